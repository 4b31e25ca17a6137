WITH
{{shared/holdings}}
SELECT user_id, count(from_card_id) AS sent_count, sum(amount)::DOUBLE AS sent_amount,
       max(created_at) AS last_sent_at,
       CASE WHEN user_id IN (SELECT id FROM bank_users WHERE total_balance > 800000000)
            THEN 'High balance'
            WHEN sum(amount) > 100000000 THEN 'High transaction volume' END AS vip_reason,
       (max(created_at) >= (SELECT max(created_at) FROM bank_transactions) - INTERVAL 90 DAY)
           IS NOT TRUE AS inactive
FROM holders LEFT JOIN holdings USING (user_id)
LEFT JOIN bank_transactions ON from_card_id = card_id
GROUP BY user_id

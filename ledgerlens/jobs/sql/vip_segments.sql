WITH
{{shared/matches}},
totals AS (
    SELECT user_id, name, total_balance AS balance, is_vip, count(transaction_id) AS sent_count,
           sum(amount) AS volume
    FROM matches GROUP BY ALL
)
SELECT user_id, name, balance::DOUBLE AS total_balance, sent_count AS total_transactions,
       volume::DOUBLE AS total_amount,
       if(balance > 800000000, 'High balance', 'High transaction volume') AS vip_reason
FROM totals WHERE balance > 800000000 OR volume > 100000000

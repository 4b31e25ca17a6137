WITH
{{shared/holdings}},
activity AS (
    SELECT user_id, created_at AS returned_at, max(amount)::DOUBLE AS largest_amount,
           lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS last_active_at
    FROM bank_transactions JOIN holdings ON card_id = from_card_id
    WHERE created_at IS NOT NULL GROUP BY user_id, created_at
)
SELECT user_id, returned_at, last_active_at,
       ((epoch_us(returned_at) - epoch_us(last_active_at)) // 86400000000)::INTEGER AS silent_days,
       largest_amount
FROM activity WHERE returned_at > last_active_at + INTERVAL 90 DAY

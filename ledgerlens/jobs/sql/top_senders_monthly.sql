WITH
{{shared/holdings}},
volumes AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, user_id, sum(amount) AS volume
    FROM bank_transactions JOIN holdings ON card_id = from_card_id
    WHERE amount > 0 AND created_at IS NOT NULL GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY volume DESC, user_id)::INTEGER AS place,
       user_id, volume::DOUBLE AS sent_amount,
       volume::DOUBLE / (sum(volume) OVER (PARTITION BY month_start))::DOUBLE AS volume_share
FROM volumes QUALIFY place <= 10

WITH
{{shared/holdings}},
failures AS (
    SELECT user_id, id, min(created_at) AS failed_at
    FROM bank_transactions JOIN holdings ON card_id = from_card_id
    WHERE lower(rtrim(status, ' ')) = 'failed' AND id IS NOT NULL GROUP BY ALL
)
SELECT user_id, count(*) AS failed_txns,
       list(failed_at ORDER BY failed_at NULLS LAST)[5] AS blocked_at,
       'Excessive failed transactions' AS block_reason
FROM failures GROUP BY user_id HAVING count(*) >= 5

WITH decided AS (
    SELECT transaction_id, last(is_fraud ORDER BY reviewed_at, is_fraud) AS is_fraud
    FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY transaction_id
),
counted AS (
    SELECT fraud_reason, count(*) AS transactions, count(is_fraud) AS decided,
           count(*) FILTER (WHERE is_fraud) AS confirmed
    FROM (SELECT DISTINCT id AS transaction_id FROM bank_transactions WHERE id IS NOT NULL)
    LEFT JOIN ({{fraud_case_files}}) USING (transaction_id)
    LEFT JOIN decided USING (transaction_id)
    GROUP BY fraud_reason
)
SELECT *, confirmed / nullif(decided, 0) AS precision,
       confirmed / nullif(sum(confirmed) OVER (), 0) AS recall
FROM counted

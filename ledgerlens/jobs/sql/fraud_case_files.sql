WITH cases AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, fraud_reason, from_card_id, created_at
    FROM ({{fraud_signals}}) WHERE transaction_id IS NOT NULL
    ORDER BY list_position(['Over limit', 'High amount failed', 'Suspicious status'], fraud_reason),
             created_at NULLS LAST, from_card_id
),
trails AS (
    SELECT transaction_id, count(*) OVER (PARTITION BY transaction_id) AS logs,
           created_at AS last_log_at, message AS last_message
    FROM (SELECT DISTINCT * FROM bank_logs)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST, message DESC NULLS LAST) = 1
)
SELECT c.*, t.created_at AS previous_sent_at, coalesce(logs, 0) AS log_count, last_log_at,
       last_message
FROM cases c
ASOF LEFT JOIN bank_transactions t
    ON t.from_card_id = c.from_card_id AND c.created_at > t.created_at
LEFT JOIN trails ON trails.transaction_id = c.transaction_id

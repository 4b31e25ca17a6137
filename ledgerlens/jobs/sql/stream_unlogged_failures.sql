SELECT DISTINCT t.id AS transaction_id, t.created_at, t.created_at + INTERVAL 1 HOUR AS due_at
FROM bank_transactions t ANTI JOIN bank_logs l
    ON l.transaction_id = t.id
   AND l.created_at BETWEEN t.created_at AND t.created_at + INTERVAL 1 HOUR
WHERE lower(rtrim(status, ' ')) = 'failed' AND t.id IS NOT NULL AND t.created_at IS NOT NULL

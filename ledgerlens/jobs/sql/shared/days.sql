-- The daily summary.
days AS (
    SELECT created_at::DATE AS transaction_date, count(id) AS total_transactions,
           sum(amount)::DOUBLE AS total_amount,
           count(*) FILTER (WHERE lower(rtrim(status, ' ')) = 'failed') AS failed_transactions,
           count(*) FILTER (WHERE lower(rtrim(status, ' ')) = 'success') AS completed_transactions
    FROM bank_transactions GROUP BY ALL
)

SELECT created_at::DATE AS transaction_date, count(*) AS all_rows,
       count(*) FILTER (WHERE is_late) AS late_rows,
       coalesce(sum(amount) FILTER (WHERE is_late), 0)::DOUBLE AS late_amount,
       max(received_at) AS settled_at
FROM (
    SELECT *, received_at > created_at::DATE + INTERVAL 30 HOUR AS is_late FROM bank_transactions
)
WHERE created_at IS NOT NULL GROUP BY ALL

WITH calendar AS (
    SELECT unnest(
        generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)
    )::DATE AS transaction_date
    FROM bank_transactions
),
daily AS (
    SELECT transaction_date, count(created_at) AS made, coalesce(sum(amount), 0) AS moved,
           count(*) FILTER (WHERE lower(rtrim(status, ' ')) = 'failed') AS failures
    FROM calendar LEFT JOIN bank_transactions ON created_at::DATE = transaction_date GROUP BY ALL
)
SELECT transaction_date, made AS transaction_count, moved::DOUBLE AS total_amount,
       (sum(made) OVER seven_days)::BIGINT AS week_count,
       (sum(moved) OVER seven_days)::DOUBLE AS week_amount,
       (sum(moved) OVER this_month)::DOUBLE AS month_amount,
       sum(failures) OVER seven_days / nullif(week_count, 0) AS week_failure_rate
FROM daily
WINDOW seven_days AS (ORDER BY transaction_date ROWS 6 PRECEDING),
       this_month AS (PARTITION BY date_trunc('month', transaction_date) ORDER BY transaction_date)

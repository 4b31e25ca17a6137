WITH
{{shared/ledger}},
figures AS (
    SELECT report_day, count(report) AS report_count,
           coalesce(sum(total_transactions), 0)::BIGINT AS reported_transactions,
           coalesce(sum(flagged_transactions), 0)::BIGINT AS reported_flagged,
           coalesce(sum(total_amount), 0) AS reported_amount,
           count(*) - count(report) AS actual_transactions,
           count(*) FILTER (WHERE amount > limit_amount) AS actual_flagged,
           coalesce(sum(amount), 0) AS actual_amount
    FROM (
        SELECT report_date::DATE AS report_day, 1 AS report, * FROM bank_reports
        UNION ALL BY NAME SELECT created_at::DATE AS report_day, amount, limit_amount FROM ledger
    )
    WHERE report_day IS NOT NULL GROUP BY report_day
)
SELECT * REPLACE (reported_amount::DOUBLE AS reported_amount,
                  actual_amount::DOUBLE AS actual_amount),
       (f.reported_amount - f.actual_amount)::DOUBLE AS amount_gap,
       CASE WHEN report_count = 0 THEN 'no_report'
            WHEN actual_transactions = 0 THEN 'no_transactions'
            WHEN (reported_transactions, reported_flagged, f.reported_amount)
                 = (actual_transactions, actual_flagged, f.actual_amount) THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM figures f

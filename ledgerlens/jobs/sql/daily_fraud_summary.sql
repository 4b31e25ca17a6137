WITH
{{shared/ledger}}
SELECT created_at::DATE AS transaction_date, count(*) AS all_transactions,
       count(*) FILTER (WHERE fraud_reason = 'Over limit') AS over_limit,
       count(*) FILTER (WHERE fraud_reason = 'High amount failed') AS high_amount_failed,
       count(*) FILTER (WHERE fraud_reason = 'Suspicious status') AS suspicious_status,
       coalesce(sum(amount) FILTER (WHERE fraud_reason IS NOT NULL), 0)::DOUBLE AS flagged_amount,
       count(fraud_reason) / count(*) AS flagged_share
FROM ledger GROUP BY ALL

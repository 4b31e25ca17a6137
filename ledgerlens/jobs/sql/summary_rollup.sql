SELECT (3 - grouping(month_start) - grouping(kind) - grouping(state))::INTEGER AS detail_level,
       month_start, kind AS transaction_type, state AS status, count(*) AS transaction_count,
       sum(amount)::DOUBLE AS total_amount, count(DISTINCT from_card_id) AS sending_cards
FROM (
    SELECT date_trunc('month', created_at)::DATE AS month_start, amount, from_card_id,
           lower(rtrim(transaction_type, ' ')) AS kind, lower(rtrim(status, ' ')) AS state
    FROM bank_transactions
)
GROUP BY ROLLUP (month_start, kind, state) HAVING count(*) > 0

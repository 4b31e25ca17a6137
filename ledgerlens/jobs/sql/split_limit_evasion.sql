WITH
{{shared/ledger}},
payments AS (
    SELECT DISTINCT id, from_card_id, amount, created_at, limit_amount AS allowed FROM ledger
    WHERE state = 'success' AND amount > 0 AND amount <= limit_amount
      AND id IS NOT NULL AND created_at IS NOT NULL
)
SELECT from_card_id AS card_id, created_at::DATE AS transaction_date,
       allowed::DOUBLE AS limit_amount, count(*) AS payment_count,
       sum(amount)::DOUBLE AS total_amount, max(amount)::DOUBLE AS largest_amount
FROM payments GROUP BY card_id, transaction_date, allowed HAVING sum(amount) > allowed

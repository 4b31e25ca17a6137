WITH pairs AS (
    SELECT sent.*, limit_amount, amount > limit_amount AS is_over,
           lower(rtrim(status, ' ')) = 'failed' AND amount > 14000000 AS is_large_failure,
           lower(rtrim(status, ' ')) IN ('success', 'pending', 'failed') AS is_known
    FROM bank_transactions sent JOIN bank_cards card ON card.id = from_card_id
)
SELECT id AS transaction_id, from_card_id, to_card_id, amount::DOUBLE AS amount,
       limit_amount::DOUBLE AS limit_amount, status, created_at, transaction_type,
       CASE WHEN is_over THEN 'Over limit' WHEN is_large_failure THEN 'High amount failed'
            ELSE 'Suspicious status' END AS fraud_reason
FROM pairs WHERE is_over OR is_large_failure OR NOT is_known

WITH
{{shared/ledger}}
SELECT id AS transaction_id, from_card_id, ledger.amount::DOUBLE AS amount, created_at, fraud_reason
FROM ledger WHERE id IS NOT NULL AND fraud_reason IS NOT NULL
GROUP BY id, from_card_id, ledger.amount, created_at, fraud_reason

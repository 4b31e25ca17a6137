SELECT * REPLACE (t.amount::DOUBLE AS amount) FROM bank_transactions t WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY received_at DESC NULLS LAST, (lower(rtrim(status, ' ')) = 'pending') IS TRUE,
             from_card_id DESC NULLS LAST, to_card_id DESC NULLS LAST, t.amount DESC NULLS LAST,
             status DESC NULLS LAST, created_at DESC NULLS LAST, transaction_type DESC NULLS LAST
) = 1

-- Distinct attempts to send, and whether any of their rows failed.
attempts AS (
    SELECT id, from_card_id, created_at,
           bool_or(lower(rtrim(status, ' ')) = 'failed') IS TRUE AS failed
    FROM bank_transactions
    WHERE id IS NOT NULL AND from_card_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)

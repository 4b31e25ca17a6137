WITH charges AS (
    SELECT id, from_card_id, to_card_id, amount AS charged, min(created_at) AS created_at
    FROM bank_transactions
    WHERE lower(rtrim(status, ' ')) = 'success' AND amount > 0 AND id IS NOT NULL
      AND from_card_id IS NOT NULL AND to_card_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY id, from_card_id, to_card_id, amount
)
SELECT id AS transaction_id, from_card_id, to_card_id, charged::DOUBLE AS amount, created_at,
       lag(id) OVER alike AS previous_id, lag(created_at) OVER alike AS previous_at
FROM charges
WINDOW alike AS (PARTITION BY from_card_id, to_card_id, charged ORDER BY created_at, id)
QUALIFY created_at <= previous_at + INTERVAL 60 SECOND

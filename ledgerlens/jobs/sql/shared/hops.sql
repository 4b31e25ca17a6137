-- Successful transfers of a positive amount between two different cards.
hops AS (
    SELECT from_card_id AS sender, to_card_id AS receiver, amount, created_at
    FROM bank_transactions
    WHERE lower(rtrim(status, ' ')) = 'success' AND amount > 0 AND from_card_id <> to_card_id
)

-- Every user row with every transaction row of each of its card rows, or with nulls.
matches AS (
    SELECT holder.id AS user_id, name, email, total_balance, is_vip, sent.id AS transaction_id,
           amount, lower(rtrim(status, ' ')) AS state, sent.created_at AS sent_at
    FROM bank_transactions sent
    JOIN bank_cards card ON card.id = sent.from_card_id
    RIGHT JOIN bank_users holder ON holder.id = card.user_id
)

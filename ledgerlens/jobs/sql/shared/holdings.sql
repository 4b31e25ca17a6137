-- Distinct users, and the distinct cards of each.
holders AS (SELECT DISTINCT id AS user_id FROM bank_users WHERE id IS NOT NULL),
holdings AS (
    SELECT DISTINCT user_id, id AS card_id FROM bank_cards JOIN holders USING (user_id)
    WHERE id IS NOT NULL
)

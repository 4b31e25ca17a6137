-- The rows of the six tables: their id, their foreign keys and their whole content.
bank_rows AS (
    SELECT 'users' AS table_name, id, []::BIGINT[] AS parents, to_json(r) AS content
    FROM bank_users r
    UNION ALL SELECT 'cards', id, [user_id], to_json(r) FROM bank_cards r
    UNION ALL SELECT 'transactions', id, [from_card_id, to_card_id], to_json(r)
    FROM bank_transactions r
    UNION ALL SELECT 'scheduled_payments', id, [card_id], to_json(r) FROM bank_scheduled_payments r
    UNION ALL SELECT 'logs', id, [transaction_id], to_json(r) FROM bank_logs r
    UNION ALL SELECT 'reports', id, [], to_json(r) FROM bank_reports r
)

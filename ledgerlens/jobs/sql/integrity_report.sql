WITH
{{shared/bank_rows}},
key_columns (table_name, column_name, is_primary, parent) AS (
    VALUES ('users', 'id', true, NULL), ('cards', 'id', true, NULL),
           ('cards', 'user_id', false, 'users'), ('transactions', 'id', true, NULL),
           ('transactions', 'from_card_id', false, 'cards'),
           ('transactions', 'to_card_id', false, 'cards'),
           ('scheduled_payments', 'id', true, NULL),
           ('scheduled_payments', 'card_id', false, 'cards'),
           ('logs', 'id', true, NULL), ('logs', 'transaction_id', false, 'transactions'),
           ('reports', 'id', true, NULL), ('fraud_detection', 'transaction_id', true, NULL),
           ('vip_users', 'user_id', true, 'users'), ('blocked_users', 'card_id', true, NULL)
),
key_values (table_name, column_name, value) AS (
    SELECT table_name, 'id', id FROM bank_rows
    UNION ALL SELECT 'cards', 'user_id', user_id FROM bank_cards
    UNION ALL SELECT 'transactions', 'from_card_id', from_card_id FROM bank_transactions
    UNION ALL SELECT 'transactions', 'to_card_id', to_card_id FROM bank_transactions
    UNION ALL SELECT 'scheduled_payments', 'card_id', card_id FROM bank_scheduled_payments
    UNION ALL SELECT 'logs', 'transaction_id', transaction_id FROM bank_logs
    UNION ALL SELECT 'fraud_detection', 'transaction_id', transaction_id
    FROM ({{over_limit_transactions}})
    UNION ALL SELECT 'vip_users', 'user_id', user_id FROM ({{high_balance_users}})
    UNION ALL SELECT 'blocked_users', 'card_id', card_id FROM ({{negative_balance_cards}})
),
found AS (
    SELECT table_name, column_name,
           count(value) - count(try_cast(value AS INTEGER)) AS int_range,
           count(copies) - count(value) AS not_null,
           if(is_primary, count(DISTINCT value) FILTER (WHERE copies > 1), NULL) AS primary_key,
           if(parent IS NULL, NULL, count(value) - count(parent_id)) AS foreign_key
    FROM key_columns
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS copies
        FROM key_values
    ) USING (table_name, column_name)
    LEFT JOIN (SELECT DISTINCT table_name AS parent_name, id AS parent_id FROM bank_rows)
        ON parent_name = parent AND parent_id = value
    GROUP BY table_name, column_name, is_primary, parent
)
SELECT * FROM found
UNPIVOT (violations FOR kind IN (int_range, not_null, primary_key, foreign_key))

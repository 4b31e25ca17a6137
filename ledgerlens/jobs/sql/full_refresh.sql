WITH
{{shared/loaded_tables}}
SELECT 'fraud_detection' AS table_name, t.id AS transaction_id, c.id AS card_id, c.user_id,
       'Amount exceeds card limit' AS reason, t.created_at AS event_at
FROM transactions t JOIN cards c ON c.id = t.from_card_id AND t.amount > c.limit_amount
UNION ALL
SELECT 'vip_users', NULL, NULL, id, 'High balance', TIMESTAMP '2025-08-01 06:00:00'
FROM users WHERE total_balance > 500000000
UNION ALL
SELECT 'blocked_users', NULL, id, NULL, 'Negative balance', TIMESTAMP '2025-08-01 06:00:00'
FROM cards WHERE balance < 0

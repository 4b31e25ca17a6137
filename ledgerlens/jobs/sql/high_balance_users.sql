SELECT id AS user_id, TIMESTAMP '2025-06-30 12:00:00' AS assigned_at, 'High balance' AS reason
FROM bank_users WHERE total_balance > 500000000

WITH
{{shared/loaded_tables}},
outcomes AS (
    SELECT id AS user_id,
           CASE WHEN bool_and(is_new) THEN 'added'
                WHEN NOT bool_or(is_new)
                     AND EXISTS (FROM loads WHERE table_name = 'users' AND is_last AND errors = 0)
                THEN 'revoked' ELSE 'kept' END AS outcome
    FROM (
        SELECT id, total_balance, false AS is_new FROM bank_users
        UNION ALL SELECT id, total_balance, true FROM users
    )
    WHERE id IS NOT NULL AND total_balance > 500000000 GROUP BY id
)
SELECT user_id,
       if(outcome = 'added', TIMESTAMP '2025-08-01 06:00:00', TIMESTAMP '2025-06-30 12:00:00')
           AS assigned_at,
       if(outcome = 'revoked', TIMESTAMP '2025-08-01 06:00:00', NULL) AS revoked_at,
       'High balance' AS reason, outcome
FROM outcomes

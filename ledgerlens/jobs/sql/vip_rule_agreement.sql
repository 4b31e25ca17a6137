WITH tests AS (
    SELECT id AS user_id, bool_or(is_vip) IS TRUE AS by_flag,
           bool_or(total_balance > 500000000) IS TRUE AS by_table,
           (id IN (SELECT user_id FROM ({{vip_segments}}))) IS TRUE AS by_view
    FROM bank_users WHERE id IS NOT NULL GROUP BY id
)
SELECT *, CASE WHEN by_flag AND by_table AND by_view THEN 'agreed'
               WHEN NOT by_table AND NOT by_view THEN 'flag_only'
               WHEN NOT by_flag THEN 'flag_missing' ELSE 'rules_differ' END AS verdict
FROM tests WHERE by_flag OR by_table OR by_view

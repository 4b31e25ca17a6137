WITH
{{shared/loaded_tables}},
{{shared/bank_rows}},
sides AS (
    SELECT table_name, id, content AS earlier, NULL AS later FROM bank_rows
    UNION ALL SELECT 'users', id, NULL, to_json(r) FROM (SELECT * EXCLUDE (record_no) FROM users) r
    UNION ALL SELECT 'cards', id, NULL, to_json(r)
    FROM (SELECT * EXCLUDE (record_no, undecoded) FROM cards) r
)
SELECT table_name, id,
       CASE WHEN count(earlier) = 0 THEN 'added' WHEN count(later) = 0 THEN 'dropped'
            ELSE 'changed' END AS change,
       count(earlier) AS stored_rows, count(later) AS delivered_rows
FROM sides
WHERE id IS NOT NULL AND table_name IN ('users', 'cards')
  AND table_name IN (SELECT table_name FROM loads WHERE is_last AND errors = 0)
GROUP BY table_name, id
HAVING list_sort(list_distinct(list(earlier))) <> list_sort(list_distinct(list(later)))

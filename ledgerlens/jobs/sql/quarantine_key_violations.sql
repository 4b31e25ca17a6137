WITH RECURSIVE
{{shared/bank_rows}},
merged AS (
    SELECT *, list_prepend(id, parents) AS keys,
           CASE table_name WHEN 'cards' THEN 'users' WHEN 'logs' THEN 'transactions'
                ELSE 'cards' END AS parent,
           count(*) OVER (PARTITION BY table_name, id) AS versions
    FROM (SELECT DISTINCT * FROM bank_rows)
),
links AS (SELECT table_name, id, parent, unnest(parents) AS parent_id FROM merged),
checked AS (
    SELECT table_name, id,
           CASE WHEN list_count(keys) < len(keys) THEN 'null_key'
                WHEN list_min(keys) < -2147483648 OR list_max(keys) > 2147483647
                THEN 'out_of_range'
                WHEN versions > 1 THEN 'duplicate_key'
                WHEN is_orphan THEN 'orphan' END AS reason
    FROM merged LEFT JOIN (
        SELECT DISTINCT l.table_name, l.id, true AS is_orphan
        FROM links l ANTI JOIN merged p ON p.table_name = l.parent AND p.id = l.parent_id
    ) USING (table_name, id)
),
rejected AS (
    SELECT table_name, id FROM checked WHERE reason IS NOT NULL
    UNION
    SELECT l.table_name, l.id
    FROM links l JOIN rejected p ON p.table_name = l.parent AND p.id = l.parent_id
)
SELECT c.table_name, c.id, coalesce(reason, 'parent_rejected') AS reason
FROM checked c
SEMI JOIN rejected r ON r.table_name = c.table_name AND r.id IS NOT DISTINCT FROM c.id

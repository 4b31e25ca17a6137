WITH
{{shared/delivery}}
SELECT * FROM load_audit
UNION ALL
SELECT (SELECT coalesce(max(retrieve_id), 0) FROM load_audit)
           + row_number() OVER (ORDER BY run_at, entry_no),
       file_name, run_at, total_rows, total_rows, errors, notes
FROM (
    SELECT *, unnest([TIMESTAMP '2025-08-01 06:00:00', TIMESTAMP '2025-08-02 06:00:00']) AS run_at
    FROM loads
)

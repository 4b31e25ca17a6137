WITH runs AS (
    SELECT *, coalesce(errors = 0, false) AS ok,
           row_number() OVER (PARTITION BY source_file ORDER BY retrieve_id) AS run_no
    FROM load_audit WHERE source_file IS NOT NULL
),
traced AS (
    SELECT *,
           run_no - coalesce(max(if(ok, run_no, NULL))
                             OVER (PARTITION BY source_file ORDER BY run_no), 0) AS streak,
           lag(total_rows) OVER (PARTITION BY source_file, ok ORDER BY run_no) AS rows_before
    FROM runs
)
SELECT source_file, count(*) AS runs, count(*) FILTER (WHERE NOT ok) AS failed_runs,
       max(streak) AS longest_failures, last(streak ORDER BY run_no) AS current_failures,
       last(retrieved_at ORDER BY run_no) FILTER (WHERE ok) AS last_loaded_at,
       last(total_rows ORDER BY run_no) FILTER (WHERE ok) AS last_rows,
       count(*) FILTER (WHERE ok AND total_rows::HUGEINT * 2 < rows_before) AS volume_drops
FROM traced GROUP BY source_file

WITH
{{shared/delivery}}
SELECT entry_key, file_name AS source_file, TIMESTAMP '2025-08-01 06:00:00' AS retrieved_at,
       total_rows, total_rows AS processed_rows, errors, notes
FROM loads

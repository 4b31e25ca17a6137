WITH
{{shared/delivery}}
SELECT entry_key, column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN column_name IN ('name', 'email', 'phone_number', 'status', 'transaction_type')
            THEN 'string'
            WHEN count(number) = count(cell)
            THEN if(bool_and(regexp_full_match(bare, '[+-]?\d+')), 'bigint', 'double')
            WHEN bool_and(lower(bare) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(cell) AS present_cells, count(record_no) - count(cell) AS missing_cells
FROM headers LEFT JOIN typed USING (entry_key, column_no, column_name)
WHERE entry_key IN (SELECT entry_key FROM loads WHERE errors = 0)
GROUP BY entry_key, column_no, column_name

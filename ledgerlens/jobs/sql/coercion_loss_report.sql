WITH
{{shared/delivery}},
checked AS (
    SELECT entry_key, column_name, record_no, cell, {{shared/cleaning_of_column}} AS cleaning,
           CASE WHEN cleaning = 'time' AND moment IS NULL THEN cell
                WHEN cleaning = 'number' AND number IS NULL THEN cell
                WHEN cleaning = 'flag' AND number IS NULL AND lower(bare) NOT IN ('true', 'false')
                THEN cell END AS bad
    FROM headers LEFT JOIN typed USING (entry_key, column_no, column_name)
    WHERE entry_key IN (SELECT entry_key FROM loads WHERE errors = 0)
)
SELECT entry_key, column_name, cleaning, count(record_no) AS total_rows,
       count(record_no) - count(cell) AS missing_cells, count(bad) AS bad_cells,
       first(bad ORDER BY alike DESC, bad) AS commonest_bad
FROM (SELECT *, count(bad) OVER (PARTITION BY entry_key, column_name, bad) AS alike FROM checked)
WHERE cleaning IS NOT NULL GROUP BY entry_key, column_name, cleaning

WITH
{{shared/delivery}},
listed AS (
    SELECT entry_key, column_no, raw_header, column_name,
           if(decoded, 'decoded', 'unmapped') AS origin
    FROM headers
    UNION ALL
    SELECT entry_key, NULL, NULL, regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'absent'
    FROM codes ANTI JOIN headers USING (entry_key, raw_header)
    WHERE entry_key IN (SELECT entry_key FROM headers)
    UNION ALL
    SELECT entry_key, NULL, NULL, 'id', 'generated'
    FROM headers GROUP BY entry_key HAVING bool_and(column_name <> 'id')
)
SELECT *, coalesce({{shared/cleaning_of_column}}, 'none') AS cleaning FROM listed

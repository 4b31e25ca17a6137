WITH
{{shared/bank_rows}}
SELECT table_name, id, count(*) AS occurrences, count(DISTINCT content) AS versions
FROM bank_rows WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1

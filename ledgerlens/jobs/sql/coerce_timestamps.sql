WITH
{{shared/delivery}},
forms AS (
    SELECT *,
           CASE WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(bare, '%m/%d/%Y') END AS month_first,
           CASE WHEN regexp_full_match(bare, '\d\d\.\d\d\.\d{4} \d\d:\d\d')
                THEN try_strptime(bare, '%d.%m.%Y %H:%M') END AS day_first
    FROM typed WHERE {{shared/cleaning_of_column}} = 'time' AND column_name <> 'updated_by'
)
SELECT entry_key, record_no, column_name, coalesce(moment, month_first, day_first) AS parsed_at,
       CASE WHEN moment IS NOT NULL THEN 'iso' WHEN month_first IS NOT NULL THEN 'month_first'
            WHEN day_first IS NOT NULL THEN 'day_first' WHEN cell IS NULL THEN 'missing'
            ELSE 'bad' END AS form
FROM forms

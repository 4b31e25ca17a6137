WITH
{{shared/delivery}}
SELECT max(whole) FILTER (WHERE column_name = 'id') AS id,
       max(moment) FILTER (WHERE column_name = 'report_date') AS report_date,
       coalesce(max(trunc(number)) FILTER (WHERE column_name = 'total_transactions'), 0)::BIGINT
           AS total_transactions,
       coalesce(max(trunc(number)) FILTER (WHERE column_name = 'flagged_transactions'), 0)::BIGINT
           AS flagged_transactions,
       coalesce(max(money) FILTER (WHERE column_name = 'total_amount'), 0)::DOUBLE AS total_amount
FROM typed WHERE table_name = 'reports' GROUP BY record_no

WITH
{{shared/delivery}}
SELECT row_number() OVER (ORDER BY record_no) AS id,
       max(whole) FILTER (WHERE column_name = 'transaction_id') AS transaction_id,
       max(cell) FILTER (WHERE column_name = 'message') AS message,
       max(moment) FILTER (WHERE column_name = 'created_at') AS created_at,
       max(cell) FILTER (WHERE column_name = '14-03') AS undecoded
FROM typed WHERE table_name = 'logs' GROUP BY record_no

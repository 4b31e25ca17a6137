WITH
{{shared/delivery}}
SELECT max(whole) FILTER (WHERE column_name = 'id') AS id,
       max(whole) FILTER (WHERE column_name = 'card_id') AS card_id,
       coalesce(max(money) FILTER (WHERE column_name = 'amount'), 0)::DOUBLE AS amount,
       max(moment) FILTER (WHERE column_name = 'payment_date') AS payment_date,
       max(moment) FILTER (WHERE column_name = 'updated_by') AS updated_by
FROM typed WHERE table_name = 'scheduled_payments' GROUP BY record_no

WITH
{{shared/delivery}}
SELECT record_no,
       max(whole) FILTER (WHERE column_name = 'id') AS id,
       max(whole) FILTER (WHERE column_name = 'from_card_id') AS from_card_id,
       max(whole) FILTER (WHERE column_name = 'to_card_id') AS to_card_id,
       coalesce(max(money) FILTER (WHERE column_name = 'amount'), 0)::DOUBLE AS amount,
       max(cell) FILTER (WHERE column_name = 'status') AS status,
       max(moment) FILTER (WHERE column_name = 'created_at') AS created_at,
       max(cell) FILTER (WHERE column_name = 'transaction_type') AS transaction_type,
       max(moment) FILTER (WHERE column_name = 'received_at') AS received_at
FROM typed_even_if_failed WHERE table_name = 'transactions' GROUP BY record_no

WITH
{{shared/delivery}}
SELECT record_no, table_name, column_name, cell AS raw_value,
       CASE WHEN cell IS NULL THEN 'missing' WHEN whole IS NULL THEN 'not_integer'
            ELSE 'out_of_range' END AS problem
FROM typed
WHERE table_name IN ('users', 'cards', 'transactions', 'scheduled_payments', 'logs', 'reports')
  AND column_name IN ('id', 'user_id', 'from_card_id', 'to_card_id', 'card_id', 'transaction_id')
  AND try_cast(whole AS INTEGER) IS NULL

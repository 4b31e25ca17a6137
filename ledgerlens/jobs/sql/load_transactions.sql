WITH
{{shared/loaded_tables}}
SELECT * EXCLUDE (record_no) REPLACE (amount::DOUBLE AS amount) FROM transactions

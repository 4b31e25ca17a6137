WITH
{{shared/loaded_tables}}
SELECT * EXCLUDE (record_no) REPLACE (total_balance::DOUBLE AS total_balance) FROM users

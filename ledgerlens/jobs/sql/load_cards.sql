WITH
{{shared/loaded_tables}}
SELECT * EXCLUDE (record_no)
         REPLACE (balance::DOUBLE AS balance, limit_amount::DOUBLE AS limit_amount)
FROM cards

WITH
{{shared/loaded_tables}},
chosen AS (
    SELECT * EXCLUDE (record_no) FROM transactions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC NULLS LAST, record_no DESC) = 1
),
applied AS (
    SELECT c.*, if(c.id IN (SELECT id FROM bank_transactions), 'updated', 'inserted') AS outcome
    FROM chosen c ANTI JOIN bank_transactions s
        ON s.id = c.id
       AND coalesce(s.received_at, '-infinity') >= coalesce(c.received_at, '-infinity')
)
SELECT * REPLACE (amount::DOUBLE AS amount) FROM (
    SELECT * FROM applied
    UNION ALL
    SELECT *, 'kept' FROM bank_transactions ANTI JOIN applied USING (id)
)

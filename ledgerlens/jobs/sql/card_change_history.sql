WITH
{{shared/loaded_tables}},
earlier AS (
    SELECT DISTINCT ON (id) id, user_id, limit_amount, is_blocked
    FROM bank_cards WHERE id IS NOT NULL
    ORDER BY user_id DESC NULLS LAST, limit_amount DESC NULLS LAST, is_blocked DESC NULLS LAST
),
later AS (
    (SELECT DISTINCT ON (id) id, user_id, limit_amount, is_blocked FROM cards WHERE id IS NOT NULL
     ORDER BY record_no DESC)
    UNION ALL
    SELECT * FROM earlier
    WHERE NOT EXISTS (FROM loads WHERE table_name = 'cards' AND is_last AND errors = 0)
)
SELECT id AS card_id, valid_from, valid_to, user_id, limit_amount::DOUBLE AS limit_amount,
       is_blocked
FROM (
    SELECT *, TIMESTAMP '2025-06-30 12:00:00' AS valid_from,
           TIMESTAMP '2025-08-01 06:00:00' AS valid_to
    FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, TIMESTAMP '2025-06-30 12:00:00', NULL FROM (FROM earlier INTERSECT FROM later)
    UNION ALL
    SELECT *, TIMESTAMP '2025-08-01 06:00:00', NULL FROM (FROM later EXCEPT FROM earlier)
)

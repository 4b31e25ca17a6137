WITH
{{shared/loaded_tables}},
listed_users AS (
    SELECT user_id FROM ({{inactive_users}})
    UNION SELECT user_id FROM ({{repeated_failure_users}})
    UNION SELECT user_id FROM ({{zero_limit_users}})
),
blocks AS (
    SELECT id AS card_id, bool_or(balance < 0) IS TRUE AS card_blocked,
           count(listed.user_id) > 0 AS owner_blocked
    FROM bank_cards card LEFT JOIN listed_users listed ON listed.user_id = card.user_id GROUP BY id
),
payments AS (
    SELECT DISTINCT id, from_card_id, amount, created_at FROM transactions
    WHERE lower(rtrim(status, ' ')) = 'success' AND amount > 0
      AND created_at > TIMESTAMP '2025-06-30 12:00:00'
)
SELECT card_id, card_blocked, owner_blocked, count(*) AS payment_count,
       sum(amount)::DOUBLE AS sent_amount, min(created_at) AS first_sent_at,
       max(created_at) AS last_sent_at
FROM blocks JOIN payments ON from_card_id = card_id WHERE card_blocked OR owner_blocked GROUP BY ALL

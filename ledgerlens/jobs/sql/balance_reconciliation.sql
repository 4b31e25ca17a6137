WITH compared AS (
    SELECT user_id, declared, count(card_id) AS card_count, coalesce(sum(lowest), 0) AS held
    FROM (
        SELECT DISTINCT id AS user_id, coalesce(total_balance, 0) AS declared
        FROM bank_users WHERE id IS NOT NULL
    )
    LEFT JOIN (
        SELECT user_id, id AS card_id, min(balance) AS lowest
        FROM bank_cards WHERE id IS NOT NULL GROUP BY ALL
    ) USING (user_id)
    GROUP BY ALL
)
SELECT user_id, declared::DOUBLE AS total_balance, card_count, held::DOUBLE AS card_balance,
       (declared - held)::DOUBLE AS gap, (declared > 500000000) <> (held > 500000000) AS changes_vip
FROM compared WHERE declared <> held

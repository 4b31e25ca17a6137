WITH upcoming AS (
    SELECT *, if(card_id IS NULL, NULL,
                 sum(planned) OVER (PARTITION BY card_id ORDER BY payment_date)) AS owed
    FROM (
        SELECT DISTINCT id AS payment_id, card_id, payment_date, amount AS planned
        FROM bank_scheduled_payments
        WHERE amount > 0 AND payment_date >= TIMESTAMP '2025-06-30 12:00:00'
    )
)
SELECT payment_id, card_id, payment_date, planned::DOUBLE AS amount, owed::DOUBLE AS due_so_far,
       CASE WHEN count(id) = 0 THEN 'unknown_card' WHEN bool_or(is_blocked) THEN 'blocked'
            WHEN planned > min(limit_amount) THEN 'over_limit'
            WHEN owed > min(balance) THEN 'insufficient_funds' ELSE 'ok' END AS verdict
FROM upcoming LEFT JOIN bank_cards ON id = card_id
GROUP BY payment_id, card_id, payment_date, planned, owed

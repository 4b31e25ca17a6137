WITH
{{shared/attempts}}
SELECT id AS transaction_id, from_card_id, created_at, count(*) OVER recent AS recent_attempts,
       min(created_at) OVER recent AS first_attempt_at
FROM attempts
WINDOW recent AS (
    PARTITION BY from_card_id ORDER BY created_at
    RANGE BETWEEN INTERVAL 600 SECOND PRECEDING AND CURRENT ROW
)
QUALIFY recent_attempts >= 5

WITH flags AS (
    SELECT DISTINCT id AS user_id,
           (id IN (SELECT user_id FROM ({{inactive_users}}))) IS TRUE AS inactive,
           (id IN (SELECT user_id FROM ({{repeated_failure_users}}))) IS TRUE AS repeated_failures,
           (id IN (SELECT user_id FROM ({{zero_limit_users}}))) IS TRUE AS zero_limit,
           (id IN (SELECT user_id FROM bank_cards WHERE balance < 0)) IS TRUE AS overdrawn
    FROM bank_users WHERE id IS NOT NULL
)
SELECT *, inactive::INT + repeated_failures::INT + zero_limit::INT + overdrawn::INT AS rules_met
FROM flags WHERE rules_met > 0

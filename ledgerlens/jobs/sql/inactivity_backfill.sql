WITH
{{shared/holdings}},
checks AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH))
        AS check_at
),
existing AS (
    SELECT DISTINCT check_at, id AS user_id
    FROM checks JOIN bank_users ON coalesce(created_at, '-infinity') < check_at WHERE id IS NOT NULL
),
sending AS (
    SELECT DISTINCT check_at, user_id, true AS sent
    FROM bank_transactions JOIN holdings ON card_id = from_card_id
    JOIN checks ON created_at >= check_at - INTERVAL 90 DAY AND created_at < check_at
),
standings AS (
    SELECT check_at, sent IS TRUE AS active,
           lag(sent IS TRUE) OVER (PARTITION BY user_id ORDER BY check_at) AS was_active
    FROM existing LEFT JOIN sending USING (check_at, user_id)
)
SELECT check_at::DATE AS check_date, count(active) AS existing_users,
       count(*) FILTER (WHERE NOT active) AS inactive_users,
       count(*) FILTER (WHERE was_active AND NOT active) AS newly_inactive,
       count(*) FILTER (WHERE active AND NOT was_active) AS reactivated
FROM checks LEFT JOIN standings USING (check_at) GROUP BY check_at

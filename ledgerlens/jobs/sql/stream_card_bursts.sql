WITH
{{shared/attempts}},
marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY from_card_id ORDER BY created_at)
                           + INTERVAL 300 SECOND AS after_gap
    FROM attempts
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE after_gap)
              OVER (PARTITION BY from_card_id ORDER BY created_at) AS burst
    FROM marked
)
SELECT from_card_id AS card_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS attempts, count(*) FILTER (WHERE failed) AS failed_attempts
FROM numbered GROUP BY from_card_id, burst HAVING count(*) >= 5

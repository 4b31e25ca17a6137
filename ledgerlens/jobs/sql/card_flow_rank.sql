WITH RECURSIVE
{{shared/hops}},
shares AS (
    SELECT sender, receiver,
           amount::DOUBLE / (sum(amount) OVER (PARTITION BY sender))::DOUBLE AS share
    FROM hops
),
nodes AS (
    SELECT card_id, count(*) OVER () AS n, card_id NOT IN (SELECT sender FROM hops) AS only_receives
    FROM (SELECT sender AS card_id FROM hops UNION SELECT receiver FROM hops)
),
ranks (iteration, card_id, only_receives, flow_rank) AS (
    SELECT 0, card_id, only_receives, 1 / n FROM nodes
    UNION ALL
    SELECT (SELECT max(iteration) + 1 FROM ranks), card_id, only_receives,
           0.15::DOUBLE / n + 0.85 * (
               coalesce(inflow, 0)
               + (SELECT coalesce(sum(flow_rank), 0) FROM ranks WHERE only_receives) / n)
    FROM nodes LEFT JOIN (
        SELECT receiver, sum(flow_rank * share) AS inflow
        FROM ranks JOIN shares ON sender = card_id GROUP BY receiver
    ) ON receiver = card_id
    WHERE (SELECT max(iteration) FROM ranks) < 20
)
SELECT card_id, flow_rank FROM ranks WHERE iteration = 20

WITH RECURSIVE
{{shared/hops}},
-- The earliest arrival at each card by a chain of exactly this many hops.
chains (card_id, reached_at, length) AS (
    SELECT receiver, min(hops.created_at), 1
    FROM hops JOIN bank_cards ON id = sender AND amount > limit_amount
    WHERE hops.created_at IS NOT NULL GROUP BY receiver
    UNION ALL
    SELECT receiver, min(created_at), length + 1
    FROM chains JOIN hops ON sender = card_id AND created_at > reached_at GROUP BY receiver, length
)
SELECT card_id, min(reached_at) AS first_reached_at, min(length) AS fewest_hops
FROM chains GROUP BY card_id

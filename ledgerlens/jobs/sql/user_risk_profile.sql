WITH
{{shared/ledger}},
{{shared/holdings}},
sent AS (
    SELECT user_id, count(DISTINCT card_id) AS card_count, count(from_card_id) AS sent_count,
           coalesce(sum(amount), 0)::DOUBLE AS sent_amount,
           count(*) FILTER (WHERE state = 'failed') AS failed_count,
           count(fraud_reason) AS flagged_count, count(DISTINCT to_card_id) AS counterparties,
           max(created_at) AS last_sent_at
    FROM holders LEFT JOIN holdings USING (user_id) LEFT JOIN ledger ON from_card_id = card_id
    GROUP BY user_id
),
received AS (
    SELECT user_id, count(to_card_id) AS received_count,
           coalesce(sum(amount), 0)::DOUBLE AS received_amount
    FROM holders LEFT JOIN holdings USING (user_id) LEFT JOIN ledger ON to_card_id = card_id
    GROUP BY user_id
)
SELECT user_id, card_count, sent_count, sent_amount, received_count, received_amount, failed_count,
       flagged_count, counterparties, last_sent_at
FROM sent JOIN received USING (user_id)

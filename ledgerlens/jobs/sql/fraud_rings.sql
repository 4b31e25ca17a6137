WITH RECURSIVE
{{shared/ledger}},
links AS (
    SELECT DISTINCT unnest([from_card_id, to_card_id]) AS a, unnest([to_card_id, from_card_id]) AS b
    FROM ledger WHERE fraud_reason IS NOT NULL AND from_card_id <> to_card_id
),
{{shared/components}}
SELECT node AS card_id, smallest AS ring_id, members AS ring_size, count(*) AS linked_cards
FROM components JOIN links ON a = node GROUP BY ALL

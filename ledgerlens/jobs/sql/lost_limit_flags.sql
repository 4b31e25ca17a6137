WITH
{{shared/loaded_tables}},
known AS (SELECT id, min(limit_amount) AS lowest FROM bank_cards GROUP BY id)
SELECT c.record_no, c.id AS card_id, cell AS raw_limit, count(*) AS flagged_transactions,
       sum(amount)::DOUBLE AS flagged_amount, lowest::DOUBLE AS known_limit,
       sum((amount > lowest)::INTEGER)::BIGINT AS still_flagged
FROM typed JOIN cards c USING (record_no)
JOIN transactions t ON t.from_card_id = c.id AND amount > 0
LEFT JOIN known ON known.id = c.id
WHERE table_name = 'cards' AND column_name = 'limit_amount' AND money IS NULL
GROUP BY ALL

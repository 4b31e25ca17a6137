WITH
{{shared/matches}}
SELECT user_id, name, email, max(sent_at) AS last_transaction_date,
       'No activity in the last 90 days' AS block_reason
FROM matches GROUP BY ALL
HAVING count(*) FILTER (WHERE sent_at >= TIMESTAMP '2025-04-01 12:00:00') = 0

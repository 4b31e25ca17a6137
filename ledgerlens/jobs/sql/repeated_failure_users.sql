WITH
{{shared/matches}}
SELECT user_id, name, count(transaction_id) FILTER (WHERE state = 'failed') AS failed_txns,
       'Excessive failed transactions' AS block_reason
FROM matches GROUP BY ALL HAVING failed_txns >= 5

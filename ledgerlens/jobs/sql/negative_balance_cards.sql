SELECT id AS card_id, 'Negative balance' AS reason, TIMESTAMP '2025-06-30 12:00:00' AS blocked_at
FROM bank_cards WHERE balance < 0

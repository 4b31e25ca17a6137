SELECT sent.id AS transaction_id, from_card_id, user_id, 'Amount exceeds card limit' AS reason,
       'flagged' AS status, sent.created_at
FROM bank_transactions sent JOIN bank_cards card ON card.id = from_card_id AND amount > limit_amount

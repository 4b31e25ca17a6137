WITH
{{shared/bank_rows}},
wanted (constraint_name, parent, missing_id, child_id) AS (
    SELECT 'fk_cards_users', 'users', user_id, id FROM bank_cards
    UNION ALL SELECT 'fk_transactions_from_card', 'cards', from_card_id, id FROM bank_transactions
    UNION ALL SELECT 'fk_transactions_to_card', 'cards', to_card_id, id FROM bank_transactions
    UNION ALL SELECT 'fk_sched_payments_card', 'cards', card_id, id FROM bank_scheduled_payments
    UNION ALL SELECT 'fk_logs_transaction', 'transactions', transaction_id, id FROM bank_logs
)
SELECT constraint_name, missing_id, count(*) AS child_rows, min(child_id) AS first_child_id
FROM wanted ANTI JOIN bank_rows ON table_name = parent AND id = missing_id
WHERE missing_id IS NOT NULL GROUP BY ALL

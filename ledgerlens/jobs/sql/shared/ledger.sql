-- Every transaction row once, with its comparable status and its sender's strictest limit.
ledger AS (
    SELECT sent.*, lower(rtrim(status, ' ')) AS state, strictest AS limit_amount,
           CASE WHEN card IS NULL THEN NULL
                WHEN amount > strictest THEN 'Over limit'
                WHEN state = 'failed' AND amount > 14000000 THEN 'High amount failed'
                WHEN state NOT IN ('success', 'pending', 'failed') THEN 'Suspicious status'
           END AS fraud_reason
    FROM bank_transactions sent
    LEFT JOIN (SELECT id AS card, min(limit_amount) AS strictest FROM bank_cards GROUP BY id)
        ON card = from_card_id
)

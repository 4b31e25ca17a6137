SELECT id AS user_id, name, email, phone_number, held AS total_cards,
       unusable AS blocked_like_cards, 'All cards have zero or negative limit' AS block_reason
FROM (
    SELECT *,
           (SELECT count(*) FROM bank_cards WHERE user_id = holder.id) AS held,
           (SELECT count(*) FROM bank_cards WHERE user_id = holder.id AND limit_amount <= 0)
               AS unusable
    FROM bank_users holder
)
WHERE unusable = nullif(held, 0)

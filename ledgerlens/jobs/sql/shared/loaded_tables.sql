{{shared/delivery}},
-- The cleaned users, cards and transactions, with the number of each row's record.
users AS (
    SELECT record_no,
           max(whole) FILTER (WHERE column_name = 'id') AS id,
           max(cell) FILTER (WHERE column_name = 'name') AS name,
           max(cell) FILTER (WHERE column_name = 'email') AS email,
           max(cell) FILTER (WHERE column_name = 'phone_number') AS phone_number,
           coalesce(max(money) FILTER (WHERE column_name = 'total_balance'), 0) AS total_balance,
           max(flag) FILTER (WHERE column_name = 'is_vip') AS is_vip,
           max(moment) FILTER (WHERE column_name = 'created_at') AS created_at
    FROM typed WHERE table_name = 'users' GROUP BY record_no
),
cards AS (
    SELECT record_no,
           max(whole) FILTER (WHERE column_name = 'id') AS id,
           max(whole) FILTER (WHERE column_name = 'user_id') AS user_id,
           coalesce(max(money) FILTER (WHERE column_name = 'balance'), 0) AS balance,
           coalesce(max(money) FILTER (WHERE column_name = 'limit_amount'), 0) AS limit_amount,
           max(flag) FILTER (WHERE column_name = 'is_blocked') AS is_blocked,
           max(cell) FILTER (WHERE column_name = 'card_type') AS card_type,
           max(moment) FILTER (WHERE column_name = 'created_at') AS created_at,
           max(cell) FILTER (WHERE column_name = '12-99') AS undecoded
    FROM typed WHERE table_name = 'cards' GROUP BY record_no
),
transactions AS (
    SELECT record_no,
           max(whole) FILTER (WHERE column_name = 'id') AS id,
           max(whole) FILTER (WHERE column_name = 'from_card_id') AS from_card_id,
           max(whole) FILTER (WHERE column_name = 'to_card_id') AS to_card_id,
           coalesce(max(money) FILTER (WHERE column_name = 'amount'), 0) AS amount,
           max(cell) FILTER (WHERE column_name = 'status') AS status,
           max(moment) FILTER (WHERE column_name = 'created_at') AS created_at,
           max(cell) FILTER (WHERE column_name = 'transaction_type') AS transaction_type,
           max(moment) FILTER (WHERE column_name = 'received_at') AS received_at
    FROM typed WHERE table_name = 'transactions' GROUP BY record_no
)

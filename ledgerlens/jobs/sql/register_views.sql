WITH listed AS (
    SELECT 'vw_fraud_detection' AS view_name, transaction_id::VARCHAR AS key
    FROM ({{fraud_signals}})
    UNION ALL SELECT 'vw_vip_users', user_id::VARCHAR FROM ({{vip_segments}})
    UNION ALL SELECT 'vw_blocked_users_1', user_id::VARCHAR FROM ({{inactive_users}})
    UNION ALL SELECT 'vw_blocked_users_2', user_id::VARCHAR FROM ({{repeated_failure_users}})
    UNION ALL SELECT 'vw_blocked_users', user_id::VARCHAR FROM ({{zero_limit_users}})
    UNION ALL SELECT 'vw_daily_summary', transaction_date::VARCHAR FROM ({{daily_summary}})
),
published (view_name, column_names) AS (
    VALUES
    ('vw_fraud_detection', 'transaction_id,from_card_id,to_card_id,amount,limit_amount,status,'
                           || 'created_at,transaction_type,fraud_reason'),
    ('vw_vip_users', 'user_id,name,total_balance,total_transactions,total_amount,vip_reason'),
    ('vw_blocked_users_1', 'user_id,name,email,last_transaction_date,block_reason'),
    ('vw_blocked_users_2', 'user_id,name,failed_txns,block_reason'),
    ('vw_blocked_users',
     'user_id,name,email,phone_number,total_cards,blocked_like_cards,block_reason'),
    ('vw_daily_summary', 'transaction_date,total_transactions,total_amount,failed_transactions,'
                         || 'completed_transactions')
)
SELECT p.view_name, column_names, count(l.view_name) AS row_count,
       count(DISTINCT key) AS distinct_keys
FROM published p LEFT JOIN listed l ON l.view_name = p.view_name GROUP BY ALL

CASE WHEN column_name IN ('is_vip', 'is_blocked') THEN 'flag'
     WHEN column_name IN ('amount', 'total_balance', 'balance', 'limit_amount',
                          'total_transactions', 'flagged_transactions', 'total_amount')
     THEN 'number'
     WHEN ends_with(column_name, '_at') OR contains(column_name, 'date') THEN 'time'
END

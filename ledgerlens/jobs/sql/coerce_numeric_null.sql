WITH
{{shared/delivery}}
SELECT b.record_no, b.table_name, i.whole AS id, b.cell AS raw_value, b.money::DOUBLE AS balance,
       if(b.table_name = 'users', b.money > 500000000, b.money < 0) IS TRUE AS meets_rule
FROM typed b LEFT JOIN (SELECT * FROM typed WHERE column_name = 'id') i USING (entry_key, record_no)
WHERE b.table_name || '.' || b.column_name IN ('users.total_balance', 'cards.balance')

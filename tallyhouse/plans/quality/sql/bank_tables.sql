-- The three bank sources.
FROM (VALUES
    ('bank_customers', 'customer_id', 'total_aum', 6),
    ('bank_transactions', 'transaction_id', 'amount', 10),
    ('compliance_alerts', 'alert_id', NULL, 7)
) sources(table_name, key_column, money_column, column_count)

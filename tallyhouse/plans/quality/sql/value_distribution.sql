SELECT table_name, column_name, value, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS pct
FROM (
    SELECT 'bank_customers' AS table_name, column_name, value FROM bank_customers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (risk_rating, account_status, client_segment))
    UNION ALL
    SELECT 'bank_transactions', column_name, value FROM bank_transactions
    UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (account_type, transaction_type, currency, branch_city, business_line)
    )
    UNION ALL
    SELECT 'compliance_alerts', column_name, value FROM compliance_alerts
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (alert_type, status, severity))
)
GROUP BY table_name, column_name, value

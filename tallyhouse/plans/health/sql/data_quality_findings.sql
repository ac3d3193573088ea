-- The quality audit's findings, without their recommendations.
SELECT finding, subject, severity, metric::DOUBLE AS metric
FROM (
    SELECT 'duplicate_key', table_name, 'Critical', count(id) - count(DISTINCT id)
    FROM {{bank_rows}} GROUP BY table_name
    UNION ALL
    SELECT 'orphan_rows', table_name, 'High', count(*)
    FROM {{bank_rows}} ANTI JOIN bank_customers USING (customer_id)
    WHERE table_name <> 'bank_customers' GROUP BY table_name
    UNION ALL
    SELECT 'negative_amounts', 'bank_transactions', 'High', count(*)
    FROM bank_transactions WHERE amount < 0
    UNION ALL
    SELECT 'missing_column', 'compliance_alerts', 'Medium', 1 - count(*)
    FROM (DESCRIBE compliance_alerts) WHERE column_name = 'transaction_id'
    UNION ALL
    SELECT 'no_key', table_name, 'Medium', column_count FROM {{schema_audit}} WHERE NOT has_key
    UNION ALL
    SELECT 'inactive_activity', 'bank_customers', 'Low', count(*)
    FROM {{stg_customers}} SEMI JOIN bank_transactions USING (customer_id)
    WHERE account_status IN ('Inactive', 'Dormant', 'Closed')
    UNION ALL
    SELECT 'uniform_columns', table_name, 'Low', count(*)
    FROM {{uniformity_check}} WHERE is_uniform GROUP BY table_name
) graded(finding, subject, severity, metric)
WHERE metric > 0

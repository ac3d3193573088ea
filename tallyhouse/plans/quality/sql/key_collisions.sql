SELECT *,
       CASE variant_count WHEN 1 THEN 'copies' WHEN row_count THEN 'reused' ELSE 'mixed' END AS kind
FROM (
    SELECT 'bank_customers', customer_id, count(*), count(DISTINCT c)
    FROM bank_customers c GROUP BY ALL
    UNION ALL
    SELECT 'bank_transactions', transaction_id, count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (loaded_at) FROM bank_transactions) t GROUP BY ALL
    UNION ALL
    SELECT 'compliance_alerts', alert_id, count(*), count(DISTINCT a)
    FROM (SELECT * EXCLUDE (loaded_at) FROM compliance_alerts) a GROUP BY ALL
) ids(table_name, key_value, row_count, variant_count)
WHERE key_value IS NOT NULL AND row_count > 1

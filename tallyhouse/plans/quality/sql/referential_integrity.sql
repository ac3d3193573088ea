SELECT table_name AS child_table, 'customer_id' AS column_name,
       if(count(*) FILTER (NOT known) = 0, 'PASS', 'FAIL') AS status,
       count(*) FILTER (NOT known) AS orphan_rows,
       count(DISTINCT customer_id) FILTER (NOT known) AS orphan_keys,
       count(DISTINCT customer_id) FILTER (known) AS covered_parents,
       100 * count(DISTINCT customer_id) FILTER (known)
           / (SELECT nullif(count(DISTINCT customer_id), 0) FROM bank_customers) AS coverage_pct
FROM {{bank_tables}}
LEFT JOIN (
    SELECT *, EXISTS (FROM bank_customers c WHERE c.customer_id = r.customer_id) AS known
    FROM {{bank_rows}} r
) USING (table_name)
WHERE table_name <> 'bank_customers'
GROUP BY table_name
UNION ALL
SELECT 'compliance_alerts', 'transaction_id', 'N/A', NULL, NULL, NULL, NULL

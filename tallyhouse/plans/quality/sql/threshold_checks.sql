WITH orphans AS (
    SELECT table_name,
           (NOT EXISTS (FROM bank_customers c WHERE c.customer_id = r.customer_id))::INT AS orphan
    FROM {{bank_rows}} r
)
SELECT 'negative_rate' AS check_name, avg(((amount < 0) IS TRUE)::INT) AS observed,
       CASE WHEN observed > 0.25 THEN 'error' WHEN observed < 0.15 THEN 'warn' ELSE 'pass' END
           AS status
FROM bank_transactions
UNION ALL
SELECT 'alert_orphan_rate', avg(orphan), if(avg(orphan) >= 0.05, 'error', 'pass')
FROM orphans WHERE table_name = 'compliance_alerts'
UNION ALL
SELECT 'transaction_orphan_rate', avg(orphan), if(avg(orphan) > 0.01, 'error', 'pass')
FROM orphans WHERE table_name = 'bank_transactions'
UNION ALL
SELECT 'customer_row_count', count(*), if(count(*) BETWEEN 1000 AND 100000, 'pass', 'error')
FROM bank_customers
UNION ALL
SELECT 'assets_out_of_range', count(*), if(count(*) > 0, 'error', 'pass')
FROM bank_customers WHERE total_aum < 0 OR total_aum > 1000000000

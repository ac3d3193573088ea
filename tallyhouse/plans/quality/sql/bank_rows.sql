-- The rows of the three bank sources, reduced to what they have in common.
SELECT 'bank_customers' AS table_name, customer_id AS id, onboarding_date AS dated,
       NULL::TIMESTAMP AS loaded_at, total_aum::DECIMAL(18, 2) AS money, customer_id
FROM bank_customers
UNION ALL
SELECT 'bank_transactions', transaction_id, transaction_date, loaded_at, amount, customer_id
FROM bank_transactions
UNION ALL
SELECT 'compliance_alerts', alert_id, alert_date, loaded_at, NULL, customer_id
FROM compliance_alerts

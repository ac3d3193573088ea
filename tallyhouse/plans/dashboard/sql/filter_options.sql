SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value)::INTEGER AS position
FROM (
    SELECT 'severity' AS dimension, severity AS value FROM compliance_alerts
    UNION
    SELECT 'client_segment', client_segment FROM bank_customers
)
WHERE value IS NOT NULL

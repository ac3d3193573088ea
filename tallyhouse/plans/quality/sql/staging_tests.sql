-- The tests that are declared on the staging views.
WITH staged_columns AS (
    SELECT 'stg_customers' AS model, column_name FROM (DESCRIBE FROM {{stg_customers}})
    UNION ALL
    SELECT 'stg_transactions', column_name FROM (DESCRIBE FROM {{stg_transactions}})
    UNION ALL
    SELECT 'stg_compliance_alerts', column_name FROM (DESCRIBE FROM {{stg_compliance_alerts}})
)
SELECT s.*, 'accepted_values' AS check_name, accepted
FROM staged_columns s
JOIN {{accepted_lists}} l ON s.column_name IN (l.column_name, 'alert_' || l.column_name)
UNION ALL
SELECT *, 'not_null', NULL FROM staged_columns
UNION ALL
SELECT *, 'unique', NULL FROM staged_columns WHERE column_name LIKE 'surrogate%'
UNION ALL
VALUES ('stg_customers', 'customer_id', 'unique', NULL),
       ('stg_transactions', 'customer_id', 'relationships', NULL)

-- The rows of each value of every column of the staging views.
SELECT model, column_name, value, count(*) AS row_count
FROM (
    SELECT 'stg_customers' AS model, * FROM (SELECT COLUMNS(*)::TEXT FROM {{stg_customers}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_transactions', * FROM (SELECT COLUMNS(*)::TEXT FROM {{stg_transactions}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_compliance_alerts', * FROM (SELECT COLUMNS(*)::TEXT FROM {{stg_compliance_alerts}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL

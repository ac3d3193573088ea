-- The cost audit's findings, without their recommendations.
SELECT finding, subject, severity, metric
FROM (
    SELECT 'slow_query_type', query_type, 'High', avg(execution_ms) / 1000, 5
    FROM {{recent_query_history}} GROUP BY query_type
    UNION ALL
    SELECT 'slow_user', user_name, 'Medium', avg(execution_ms) / 1000, 5
    FROM {{recent_query_history}} GROUP BY user_name
    UNION ALL
    SELECT 'costly_warehouse', warehouse_name, 'High', credits_per_query, 0.3
    FROM {{warehouse_efficiency}}
    UNION ALL
    SELECT 'dominant_service', service_type, 'Medium', pct_of_total / 100, 0.5
    FROM {{credits_by_service}} QUALIFY sum(credits) OVER () > 0
    UNION ALL
    SELECT 'idle_days', 'account', 'Medium', idle_days, 0 FROM {{usage_summary}}
) graded(finding, subject, severity, metric, threshold)
WHERE subject IS NOT NULL AND round(metric, 12) > threshold

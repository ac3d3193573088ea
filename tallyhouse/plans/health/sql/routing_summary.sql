WITH routed AS MATERIALIZED (
    SELECT coalesce(destination, 'none') AS destination, severity, channel
    FROM {{health_check_routing}}
)
SELECT 'detail' AS level, *, count(*) AS finding_count FROM routed GROUP BY ALL
UNION ALL
SELECT 'destination', destination, NULL, NULL, count(*) FROM routed GROUP BY destination
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*) FROM routed

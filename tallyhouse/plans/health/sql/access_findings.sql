-- The access audit's findings, without their recommendations.
SELECT finding, subject, severity, metric::DOUBLE AS metric
FROM (
    SELECT 'admin_owns_production', object_type || ':' || object_name, 'Critical', 1
    FROM {{ownership_risk}} WHERE risk_level = 'HIGH'
    UNION ALL
    SELECT 'role_scope', role_name, 'Medium', count(*)
    FROM {{ownership_risk}} JOIN account_roles ON role_name = owner_role AND NOT is_system
    GROUP BY role_name HAVING count(DISTINCT (environment = 'production') IS TRUE) = 2
    UNION ALL
    SELECT 'production_access', role_name, 'Medium', object_count
    FROM {{production_access}} JOIN account_roles USING (role_name) WHERE NOT is_system
    UNION ALL
    SELECT 'unused_role', role_name, 'Low', 1 FROM {{unused_roles}}
) graded(finding, subject, severity, metric)

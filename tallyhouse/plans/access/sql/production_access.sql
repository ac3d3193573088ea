SELECT heir AS role_name, count(DISTINCT (object_type, object_name)) AS object_count,
       count(DISTINCT (object_type, object_name)) FILTER (depth = 0) AS direct_object_count,
       bool_and(privilege IN ('SELECT', 'USAGE', 'REFERENCES', 'MONITOR')) AS is_read_only
FROM {{privilege_grants}} p
JOIN account_objects USING (object_type, object_name)
JOIN {{role_reach}} ON reached = p.role_name
WHERE environment = 'production'
GROUP BY heir

SELECT user_name, role_name, granted_since, max(start_time::DATE) AS last_used
FROM {{user_role_assignments}}
ANTI JOIN {{recent_query_history}} USING (user_name, role_name)
LEFT JOIN (FROM query_history WHERE start_time < '2026-03-27') USING (user_name, role_name)
WHERE granted_since < '2026-03-27'
GROUP BY ALL

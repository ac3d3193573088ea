SELECT role_name, count(DISTINCT privilege) AS privilege_count,
       string_agg(DISTINCT privilege, ', ' ORDER BY privilege) AS privilege_list
FROM {{privilege_grants}}
WHERE object_type = 'ACCOUNT'
GROUP BY role_name

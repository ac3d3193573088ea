SELECT row_number() OVER (ORDER BY count(*) DESC, role_name)::INTEGER AS position, role_name,
       count(DISTINCT object_type) AS object_types, count(*) AS total_grants
FROM {{privilege_grants}}
GROUP BY role_name
QUALIFY position <= 20

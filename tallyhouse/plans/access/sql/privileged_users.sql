SELECT user_name, reached AS admin_role, depth, via_role
FROM {{user_reach}}
WHERE reached IN ('ACCOUNTADMIN', 'SECURITYADMIN')
QUALIFY row_number() OVER (PARTITION BY user_name, reached ORDER BY depth, via_role) = 1

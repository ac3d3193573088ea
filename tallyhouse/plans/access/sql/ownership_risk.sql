SELECT object_type, object_name, role_name AS owner_role, environment,
       CASE if(role_name = 'ACCOUNTADMIN', environment, NULL)
           WHEN 'production' THEN 'HIGH' WHEN 'shared' THEN 'MEDIUM' ELSE 'LOW'
       END AS risk_level
FROM account_objects
LEFT JOIN (FROM {{privilege_grants}} WHERE privilege = 'OWNERSHIP') USING (object_type, object_name)
WHERE object_type IN ('DATABASE', 'WAREHOUSE')

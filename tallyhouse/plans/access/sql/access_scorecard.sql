SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status,
       avg((violations = 0)::INT) OVER () AS share_passed
FROM (
    SELECT 'no_direct_user_grants', count(DISTINCT (grantee_name, privilege, granted_on, name))
    FROM grants_to_roles WHERE deleted_on IS NULL AND granted_to = 'USER'
    UNION ALL
    SELECT 'sound_hierarchy', 2 - count(*)
    FROM {{role_reach}} WHERE heir = 'ACCOUNTADMIN' AND reached IN ('SECURITYADMIN', 'SYSADMIN')
    UNION ALL
    SELECT 'separation_of_duties', count(*) FROM {{ownership_risk}} WHERE risk_level = 'HIGH'
    UNION ALL
    SELECT 'least_privilege', count(*) FROM {{privileged_users}} WHERE admin_role = 'ACCOUNTADMIN'
    UNION ALL
    SELECT 'documented_roles', count(*)
    FROM account_roles WHERE NOT is_system AND trim(coalesce(comment, ''), ' ') = ''
) practices(practice, violations)

SELECT DISTINCT grantee_name AS grantee_role, name AS granted_role
FROM grants_to_roles
WHERE deleted_on IS NULL AND granted_on = 'ROLE'

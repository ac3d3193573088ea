SELECT DISTINCT grantee_name AS role_name, privilege, granted_on AS object_type, name AS object_name
FROM grants_to_roles
WHERE deleted_on IS NULL AND granted_to = 'ROLE'

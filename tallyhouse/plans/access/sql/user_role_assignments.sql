SELECT grantee_name AS user_name, role AS role_name, min(created_on) AS granted_since,
       role IN (SELECT r.role_name FROM account_roles r) AS role_exists
FROM grants_to_users
WHERE deleted_on IS NULL
GROUP BY grantee_name, role

SELECT role_name,
       (SELECT count(*) FROM {{user_role_assignments}} a WHERE a.role_name = r.role_name)
           AS assigned_users,
       (SELECT count(*) FROM {{role_edges}} WHERE granted_role = role_name) AS granted_to_roles,
       (SELECT count(*) FROM {{role_edges}} WHERE grantee_role = role_name) AS granted_roles,
       created_on, is_system
FROM account_roles r

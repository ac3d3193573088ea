SELECT role_name, created_on, is_system
FROM account_roles ANTI JOIN {{user_reach}} ON reached = role_name

-- Every role that a user holds or inherits, once for each directly held role that leads to it.
SELECT user_name, role_name AS via_role, reached, depth
FROM {{user_role_assignments}} JOIN {{role_reach}} ON heir = role_name

WITH effective AS MATERIALIZED (FROM {{user_reach}}),
privileges AS (
    SELECT user_name, privilege, object_type, object_name
    FROM effective JOIN {{privilege_grants}} ON role_name = reached
    UNION
    SELECT grantee_name, privilege, granted_on, name
    FROM grants_to_roles WHERE deleted_on IS NULL AND granted_to = 'USER'
)
SELECT user_name, count(DISTINCT via_role) AS direct_roles,
       count(DISTINCT reached) AS effective_roles,
       (SELECT count(*) FROM privileges p WHERE p.user_name = e.user_name AND object_type <> 'ROLE')
           AS effective_privileges
FROM effective e
GROUP BY user_name

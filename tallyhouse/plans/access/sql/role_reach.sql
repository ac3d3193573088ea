-- Every role that is named anywhere, with itself at depth 0 and all that it inherits.
WITH RECURSIVE reach(heir, reached, depth) USING KEY (heir, reached) AS (
    SELECT name, name, 0
    FROM (SELECT unnest([grantee_name, name]) AS name FROM grants_to_roles
          UNION SELECT role FROM grants_to_users)
    UNION ALL
    SELECT DISTINCT r.heir, e.granted_role, r.depth + 1
    FROM reach r JOIN {{role_edges}} e ON e.grantee_role = r.reached
    ANTI JOIN recurring.reach seen ON seen.heir = r.heir AND seen.reached = e.granted_role
)
FROM reach

-- The roles that users had on exactly one of two review dates.
WITH RECURSIVE reviews(status, day) AS (
    VALUES ('lost', DATE '2026-01-25'), ('gained', DATE '2026-04-25')
), held AS (
    SELECT DISTINCT status, grantee_name AS user_name, role FROM grants_to_users, reviews
    WHERE created_on <= day AND coalesce(deleted_on > day, true)
), edges AS (
    SELECT DISTINCT status, grantee_name, name FROM grants_to_roles, reviews
    WHERE granted_on = 'ROLE' AND created_on <= day AND coalesce(deleted_on > day, true)
), reach(status, role, reached, depth) USING KEY (status, role, reached) AS (
    SELECT DISTINCT status, role, role, 0 FROM held
    UNION ALL
    SELECT DISTINCT r.status, r.role, e.name, r.depth + 1
    FROM reach r JOIN edges e ON e.status = r.status AND e.grantee_name = r.reached
    ANTI JOIN recurring.reach seen
        ON seen.status = r.status AND seen.role = r.role AND seen.reached = e.name
)
SELECT user_name, reached AS role_name, min(status) AS status, min(depth) AS depth,
       first(role ORDER BY depth, role) AS via_role
FROM held JOIN reach USING (status, role)
GROUP BY user_name, reached
HAVING count(DISTINCT status) = 1

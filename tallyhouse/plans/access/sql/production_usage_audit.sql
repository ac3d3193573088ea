-- The production tables and views that each role's statements name, against its live privileges.
WITH split AS (
    SELECT *, regexp_extract_all(
                  regexp_replace(query_text, '(?s)--[^\n]*|/\*.*?\*/|/\*.*|''[^'']*''?|"[^"]*"?', ' ', 'g'),
                  '[A-Za-z0-9_.]+') AS words
    FROM query_history
), placed AS (
    SELECT query_id, role_name, user_name, start_time, unnest(words) AS object_name,
           upper(unnest([''] || words)) AS last, upper(unnest(['', ''] || words)) AS earlier
    FROM split
), uses AS (
    SELECT role_name, object_type, object_name, count(DISTINCT query_id) AS query_count,
           count(DISTINCT query_id) FILTER (
               last IN ('INTO', 'UPDATE', 'TRUNCATE')
               OR earlier || ' ' || last IN ('DELETE FROM', 'TRUNCATE TABLE')) AS write_count,
           count(DISTINCT user_name) AS user_count, max(start_time) AS last_used
    FROM placed JOIN account_objects USING (object_name)
    WHERE environment = 'production' AND object_type IN ('TABLE', 'VIEW')
    GROUP BY ALL
), granted AS (
    SELECT heir AS role_name, object_type, object_name,
           if(bool_and(privilege IN ('SELECT', 'USAGE', 'REFERENCES', 'MONITOR')), 'read', 'write') AS level
    FROM {{privilege_grants}} p JOIN {{role_reach}} ON reached = p.role_name
    GROUP BY heir, object_type, object_name
)
SELECT uses.*, coalesce(level, 'none') AS live_access,
       live_access = 'none' OR (live_access = 'read' AND write_count > 0) AS needs_review
FROM uses LEFT JOIN granted USING (role_name, object_type, object_name)

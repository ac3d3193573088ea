WITH kinds AS (
    SELECT 'user_role' AS grant_kind, created_on, deleted_on FROM grants_to_users
    UNION ALL
    SELECT if(granted_on = 'ROLE', 'role_role', 'privilege'), created_on, deleted_on
    FROM grants_to_roles
), events AS (
    SELECT grant_kind, unnest([created_on, deleted_on]) AS change_date, unnest([1, -1]) AS step
    FROM kinds
)
SELECT grant_kind, change_date, count(*) FILTER (step = 1) AS granted_count,
       count(*) FILTER (step = -1) AS revoked_count,
       sum(sum(step)) OVER (PARTITION BY grant_kind ORDER BY change_date)::BIGINT AS live_count
FROM events
WHERE change_date IS NOT NULL
GROUP BY grant_kind, change_date

SELECT *, EXISTS (
           FROM grants_to_users
           WHERE grantee_name = user_name AND role = 'ACCOUNTADMIN'
             AND usage_date BETWEEN created_on AND coalesce(deleted_on, usage_date)
       ) AS has_direct_grant
FROM (
    SELECT user_name, start_time::DATE AS usage_date, count(*) AS query_count,
           min(start_time) AS first_start, max(start_time) AS last_start
    FROM query_history WHERE role_name = 'ACCOUNTADMIN'
    GROUP BY ALL
)

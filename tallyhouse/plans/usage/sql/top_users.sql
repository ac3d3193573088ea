SELECT row_number() OVER (ORDER BY count(*) DESC, user_name NULLS LAST)::INTEGER AS position,
       user_name, count(*) AS total_queries,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_queries,
       coalesce(sum(cloud_credits), 0)::DECIMAL(28, 6) AS cloud_credits,
       avg(execution_ms) / 1000 AS avg_execution_seconds
FROM {{recent_query_history}}
GROUP BY user_name
QUALIFY position <= 10

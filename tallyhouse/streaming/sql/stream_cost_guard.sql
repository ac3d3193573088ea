SELECT user_name, date_trunc('hour', start_time) AS hour_start,
       sum(q.cloud_credits)::DECIMAL(28, 6) AS cloud_credits, count(*) AS query_count,
       count(*) FILTER (q.cloud_credits > 0.01) AS costly_queries,
       first(query_id ORDER BY q.cloud_credits DESC NULLS LAST, query_id) AS top_query_id
FROM query_history q
GROUP BY user_name, hour_start
HAVING sum(q.cloud_credits) > 0.01

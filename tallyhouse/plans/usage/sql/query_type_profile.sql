SELECT row_number() OVER (ORDER BY count(*) DESC, query_type NULLS LAST)::INTEGER AS position,
       query_type, count(*) AS query_count, avg(execution_ms) / 1000 AS avg_execution_seconds,
       avg(bytes_scanned) / 1048576 AS avg_mb_scanned,
       coalesce(sum(cloud_credits), 0)::DECIMAL(28, 6) AS cloud_credits
FROM {{recent_query_history}}
GROUP BY query_type
QUALIFY position <= 10

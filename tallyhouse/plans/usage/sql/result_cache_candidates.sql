SELECT first(query_id ORDER BY start_time, query_id) AS first_query_id, count(*) AS run_count,
       count(*) FILTER (repeats) AS repeat_count,
       coalesce(sum(execution_ms) FILTER (repeats), 0)::BIGINT AS repeat_ms
FROM (
    SELECT *, start_time - INTERVAL 600 SECONDS
              <= lag(start_time) OVER (PARTITION BY query_text ORDER BY start_time, query_id)
              AS repeats
    FROM query_history WHERE query_type = 'SELECT' AND query_text <> ''
)
GROUP BY query_text
HAVING bool_or(repeats)

SELECT warehouse_name, total_credits, count(query_id) AS total_queries,
       total_credits / nullif(count(query_id), 0) AS credits_per_query,
       avg(execution_ms) / 1000 AS avg_query_seconds
FROM {{credits_by_warehouse}} LEFT JOIN {{recent_query_history}} USING (warehouse_name)
GROUP BY warehouse_name, total_credits

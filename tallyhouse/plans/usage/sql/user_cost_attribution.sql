WITH slots AS (
    SELECT warehouse_name, date_trunc('hour', start_time) AS hour,
           coalesce(sum(credits_used), 0) AS credits
    FROM {{recent_warehouse_metering}}
    GROUP BY ALL
), shares AS (
    SELECT warehouse_name, date_trunc('hour', start_time) AS hour, user_name,
           execution_ms / sum(execution_ms) OVER (PARTITION BY warehouse_name, hour) AS share
    FROM {{recent_query_history}}
    WHERE execution_ms > 0
)
SELECT false AS is_idle, user_name, count(*) AS query_count,
       sum(credits * share) AS attributed_credits
FROM slots JOIN shares USING (warehouse_name, hour)
GROUP BY user_name
UNION ALL
SELECT true, NULL, 0, coalesce(sum(credits), 0)
FROM slots ANTI JOIN shares USING (warehouse_name, hour)

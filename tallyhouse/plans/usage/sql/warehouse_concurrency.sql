-- The statements that run in each warehouse hour of 30 days, with that hour's credits.
WITH runs AS (
    SELECT query_id, warehouse_name, start_time, start_time + to_milliseconds(execution_ms) AS end_time
    FROM query_history WHERE warehouse_name IS NOT NULL AND execution_ms > 0
), pieces AS (
    SELECT query_id, warehouse_name, hour_start, epoch_us(greatest(start_time, hour_start)) AS begins,
           epoch_us(least(end_time, hour_start + INTERVAL 1 HOUR)) AS ends
    FROM runs
    JOIN range(TIMESTAMP '2026-03-27', TIMESTAMP '2026-04-26', INTERVAL 1 HOUR) hours(hour_start)
        ON start_time < hour_start + INTERVAL 1 HOUR AND end_time > hour_start
), measured AS (
    SELECT *,
           (SELECT count(*) FROM pieces o
            WHERE o.warehouse_name = p.warehouse_name AND o.hour_start = p.hour_start
              AND o.begins <= p.begins AND o.ends > p.begins) AS running,
           max(ends) OVER (PARTITION BY warehouse_name, hour_start ORDER BY begins, query_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM pieces p
)
SELECT warehouse_name, hour_start, coalesce(sum(credits_used), 0)::DECIMAL(28, 6) AS credits,
       count(query_id) AS query_count, coalesce(max(running), 0) AS peak_running,
       coalesce(sum(ends - begins), 0) / 3600e6 AS avg_running,
       sum(greatest(ends - greatest(begins, busy_until), 0)) / 1e6 AS busy_seconds
FROM (
    FROM measured
    UNION ALL BY NAME
    SELECT warehouse_name, date_trunc('hour', start_time) AS hour_start, credits_used
    FROM {{recent_warehouse_metering}}
)
GROUP BY warehouse_name, hour_start

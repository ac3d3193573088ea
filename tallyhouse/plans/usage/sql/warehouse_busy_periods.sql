WITH spans AS (
    SELECT warehouse_name, query_id, start_time,
           start_time + to_microseconds(1000 * greatest(execution_ms, 0)) AS end_time
    FROM query_history WHERE warehouse_name IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(start_time) - max(epoch_us(end_time)) OVER (
                  PARTITION BY warehouse_name ORDER BY start_time, query_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (
                  PARTITION BY warehouse_name ORDER BY start_time, query_id) AS period
    FROM gaps
)
SELECT warehouse_name, min(start_time) AS period_start, max(end_time) AS period_end,
       count(*) AS query_count,
       (epoch_us(min(start_time))
        - lag(epoch_us(max(end_time))) OVER (PARTITION BY warehouse_name ORDER BY period)) / 1e6
           AS idle_seconds_before
FROM numbered
GROUP BY warehouse_name, period

-- Each statement holds its warehouse until the delay after its end. A sweep over the starts and
-- ends of these holds adds up the time during which at least one is open.
WITH holds AS (
    SELECT warehouse_name, unnest([60, 300, 600]) AS suspend_seconds, epoch_us(start_time) AS began,
           1000 * greatest(execution_ms, 0) AS took
    FROM query_history WHERE warehouse_name IS NOT NULL
), moments AS (
    SELECT warehouse_name, suspend_seconds, unnest([1, -1]) AS step,
           unnest([began, began + took + 1000000 * suspend_seconds]) AS moment
    FROM holds
), swept AS (
    SELECT warehouse_name, suspend_seconds, sum(sum(step)) OVER timeline AS open_holds,
           lead(moment) OVER timeline - moment AS lasts
    FROM moments
    GROUP BY warehouse_name, suspend_seconds, moment
    WINDOW timeline AS (PARTITION BY warehouse_name, suspend_seconds ORDER BY moment)
)
SELECT *, 100 * (1 - running_hours / max(running_hours) OVER (PARTITION BY warehouse_name))
              AS saving_pct
FROM (
    SELECT warehouse_name, suspend_seconds, count(*) FILTER (open_holds = 0) AS resume_count,
           sum(lasts) FILTER (open_holds > 0) / 3.6e9 AS running_hours
    FROM swept
    GROUP BY ALL
)

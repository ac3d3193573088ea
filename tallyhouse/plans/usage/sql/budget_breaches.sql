SELECT warehouse_name, month, level_pct, min(day) AS breach_date,
       arg_min(running, day)::DECIMAL(28, 6) AS running_credits
FROM (
    SELECT warehouse_name, start_time::DATE AS day, date_trunc('month', start_time)::DATE AS month,
           sum(credits_used) OVER (PARTITION BY warehouse_name, month ORDER BY day) AS running
    FROM warehouse_metering
)
JOIN (VALUES (80), (100)) levels(level_pct) ON running >= level_pct
GROUP BY ALL

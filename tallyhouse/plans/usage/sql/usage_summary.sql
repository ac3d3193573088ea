WITH services AS (FROM {{credits_by_service}}),
costliest AS (FROM services ORDER BY credits DESC, service_type LIMIT 1)
SELECT *, total_credits::DOUBLE AS projected_credits, total_credits::DOUBLE * 0.7 AS projected_low,
       total_credits::DOUBLE * 0.8 AS projected_high
FROM (
    SELECT (SELECT coalesce(sum(credits), 0)::DECIMAL(28, 6) FROM services) AS total_credits,
           count(DISTINCT usage_date)::INTEGER AS active_days,
           30 - count(DISTINCT usage_date)::INTEGER AS idle_days,
           count(DISTINCT warehouse_name) AS active_warehouses,
           (SELECT service_type FROM costliest) AS top_service,
           (SELECT pct_of_total FROM costliest) AS top_service_pct
    FROM {{recent_warehouse_metering}}
    WHERE credits_used > 0
)

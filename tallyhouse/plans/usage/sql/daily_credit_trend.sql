SELECT usage_date, sum(credits_used)::DECIMAL(28, 6) AS daily_credits,
       count(DISTINCT warehouse_name) FILTER (credits_used > 0) AS active_warehouses,
       rank() OVER (ORDER BY sum(credits_used) DESC)::INTEGER AS peak_rank
FROM {{recent_warehouse_metering}}
GROUP BY usage_date
HAVING max(credits_used) > 0

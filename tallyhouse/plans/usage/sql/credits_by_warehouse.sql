SELECT warehouse_name, total_credits,
       100 * total_credits / nullif(sum(total_credits) OVER (), 0) AS pct_of_total,
       days_used, total_credits / nullif(days_used, 0) AS credits_per_day
FROM (
    SELECT warehouse_name, coalesce(sum(credits_used), 0)::DECIMAL(28, 6) AS total_credits,
           count(DISTINCT usage_date) FILTER (credits_used > 0)::INTEGER AS days_used
    FROM {{recent_warehouse_metering}}
    GROUP BY ALL
)

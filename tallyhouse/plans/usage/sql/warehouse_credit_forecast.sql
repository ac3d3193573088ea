WITH recent AS (
    SELECT warehouse_name, usage_date - DATE '2026-03-26' AS x, credits_used
    FROM {{recent_warehouse_metering}}
), points AS (
    SELECT warehouse_name, x, coalesce(sum(credits_used), 0) AS y
    FROM (SELECT warehouse_name, unnest(range(1, 31)) AS x FROM {{credits_by_warehouse}})
    LEFT JOIN recent USING (warehouse_name, x)
    GROUP BY ALL
)
SELECT *, list_sum([greatest(intercept + daily_slope * x, 0) FOR x IN range(31, 61)])
              AS forecast_credits
FROM (
    SELECT warehouse_name, sum(y)::DECIMAL(28, 6) AS period_credits,
           regr_slope(y, x) AS daily_slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY ALL
)

SELECT table_name, lag_days, count(*) AS row_count, 100 * max(share) AS cumulative_pct
FROM (
    SELECT table_name, (loaded_at::DATE - dated)::INTEGER AS lag_days,
           cume_dist() OVER (PARTITION BY table_name ORDER BY loaded_at::DATE - dated) AS share
    FROM {{bank_rows}}
    WHERE dated IS NOT NULL AND loaded_at IS NOT NULL
)
GROUP BY ALL

SELECT *, 100 * credits / nullif(sum(credits) OVER (), 0) AS pct_of_total,
       100 * sum(credits) OVER (PARTITION BY service_family) / nullif(sum(credits) OVER (), 0)
           AS family_pct
FROM (
    SELECT service_type, split_part(service_type, '_', 1) AS service_family,
           coalesce(sum(credits_used), 0)::DECIMAL(28, 6) AS credits
    FROM {{recent_service_metering}}
    GROUP BY ALL
)

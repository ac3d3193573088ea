SELECT current_category, candidate_category, count(*) AS customer_count,
       coalesce(sum(assets), 0)::DECIMAL(28, 2) AS total_assets,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY current_category) AS pct_of_current
FROM (
    SELECT n, assets, max(category) FILTER (under_set = 'current') AS current_category,
           max(category) FILTER (under_set = 'candidate') AS candidate_category
    FROM {{rule_outcomes}}
    GROUP BY ALL
)
GROUP BY current_category, candidate_category

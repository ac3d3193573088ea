SELECT table_name, money_column AS column_name, count(money) AS value_count,
       min(money) AS min_value, max(money) AS max_value, avg(money) AS mean_value,
       ((quantile_disc(money, 0.5) - quantile_disc(-money, 0.5)) * 0.5)::DECIMAL(19, 3)
           AS median_value,
       stddev_samp(money) AS stddev_value
FROM {{bank_tables}} LEFT JOIN {{bank_rows}} USING (table_name)
WHERE money_column IS NOT NULL
GROUP BY ALL

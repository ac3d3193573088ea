SELECT table_name, id AS record_id, money AS value,
       (money - avg(money) OVER own_table) / nullif(stddev_samp(money) OVER own_table, 0) AS z_score
FROM {{bank_rows}}
WINDOW own_table AS (PARTITION BY table_name)
QUALIFY abs(z_score) > 3

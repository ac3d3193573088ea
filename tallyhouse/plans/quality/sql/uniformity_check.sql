SELECT table_name, column_name, count(deviation) AS value_count, max(deviation) AS max_deviation,
       count(deviation) >= 2 AND round(max(deviation), 12) <= 0.05 AS is_uniform
FROM {{accepted_lists}}
LEFT JOIN (
    SELECT table_name, column_name,
           abs(row_count / avg(row_count) OVER (PARTITION BY table_name, column_name) - 1)
               AS deviation
    FROM {{trimmed_value_counts}} WHERE is_accepted
) USING (table_name, column_name)
GROUP BY table_name, column_name

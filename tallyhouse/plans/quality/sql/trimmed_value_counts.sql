-- The rows of each non-null trimmed category value, and whether the value is accepted.
SELECT table_name, column_name, trim(d.value, ' ') AS value, sum(row_count)::BIGINT AS row_count,
       list_contains(accepted, trim(d.value, ' ')) AS is_accepted
FROM {{value_distribution}} d JOIN {{accepted_lists}} USING (table_name, column_name)
WHERE d.value IS NOT NULL
GROUP BY ALL

SELECT table_name, key_column,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
       count(id) AS distinct_keys, count(id) FILTER (n > 1) AS duplicate_groups,
       coalesce(sum(n - 1) FILTER (id IS NOT NULL), 0)::BIGINT AS excess_rows,
       coalesce(max(n) FILTER (id IS NOT NULL), 0) AS largest_group
FROM {{bank_tables}}
LEFT JOIN (SELECT table_name, id, count(*) AS n FROM {{bank_rows}} GROUP BY ALL) USING (table_name)
GROUP BY ALL

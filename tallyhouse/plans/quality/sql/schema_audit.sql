SELECT table_name, count(*) AS column_count, count(*) FILTER (is_nullable) AS nullable_columns,
       bool_and(is_nullable) AS all_nullable,
       count(*) FILTER (data_type = 'VARCHAR' AND (max_length < 16777216) IS NOT TRUE)
           AS unbounded_strings,
       bool_or(is_key IS TRUE) AS has_key
FROM column_catalog
GROUP BY table_name

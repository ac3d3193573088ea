-- The table overview without the stored size, which depends on the storage.
SELECT t.table_name, count(r.table_name) AS row_count, column_count, min(dated) AS min_date,
       max(dated) AS max_date, count(*) FILTER (dated > '2026-04-25') AS future_rows
FROM {{bank_tables}} t LEFT JOIN {{bank_rows}} r ON r.table_name = t.table_name
GROUP BY ALL

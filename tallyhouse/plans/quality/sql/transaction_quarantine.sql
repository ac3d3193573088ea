WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM bank_transactions),
cells AS (
    SELECT n::BIGINT AS n, column_name, value FROM (SELECT COLUMNS(*)::TEXT FROM numbered)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (n))))
), failures AS (
    SELECT n, 'null:' || column_name AS reason FROM cells WHERE value IS NULL
    UNION ALL
    SELECT n, 'value:' || column_name FROM cells JOIN {{accepted_lists}} USING (column_name)
    WHERE NOT list_contains(accepted, trim(value, ' '))
    UNION ALL
    SELECT n, 'orphan:customer_id' FROM numbered ANTI JOIN bank_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
)
SELECT * EXCLUDE (n)
FROM numbered
JOIN (SELECT n, string_agg(reason, ',' ORDER BY reason) AS reasons FROM failures GROUP BY n)
    USING (n)

-- The tests that the trimmed values of the usage, access and catalog tables support.
WITH counts AS MATERIALIZED (
    SELECT table_name, column_name, kind, trim(cell, ' ') AS value, count(*) AS n
    FROM {{platform_columns}} JOIN {{platform_cells}} USING (table_name, column_name)
    GROUP BY ALL
), facts AS (
    SELECT table_name, column_name, kind, count(value) = count(*) AS is_complete,
           max(n) FILTER (value IS NOT NULL) = 1 AS is_unique, count(value) AS different,
           sum(n) FILTER (value IS NOT NULL) AS filled
    FROM counts GROUP BY ALL HAVING different > 0
), described AS (
    FROM counts JOIN (SELECT * EXCLUDE (kind) FROM facts) USING (table_name, column_name)
    WHERE value IS NOT NULL
)
SELECT table_name, column_name, 'not_null' AS test_name, NULL::VARCHAR AS argument,
       0::BIGINT AS failing_rows
FROM facts WHERE is_complete
UNION ALL
SELECT table_name, column_name, 'unique', NULL, 0 FROM facts WHERE is_unique
UNION ALL
SELECT table_name, column_name, 'accepted_values', value, 0
FROM described WHERE kind = 'text' AND NOT is_unique AND different <= 10
UNION ALL
SELECT c.table_name, c.column_name, 'relationships', p.table_name || '.' || p.column_name,
       sum(if(known.value IS NULL, c.n, 0))::BIGINT AS lacking
FROM described c
JOIN facts p ON p.is_unique AND p.kind = c.kind AND p.table_name <> c.table_name
LEFT JOIN counts known
    ON known.table_name = p.table_name AND known.column_name = p.column_name AND known.value = c.value
WHERE c.kind IN ('text', 'integer')
GROUP BY c.table_name, c.column_name, c.filled, p.table_name, p.column_name
HAVING 100 * lacking <= c.filled

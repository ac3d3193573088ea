WITH declared AS (
    SELECT 'bank_customers' AS table_name, * FROM (DESCRIBE bank_customers)
    UNION ALL
    SELECT 'bank_transactions', * FROM (DESCRIBE bank_transactions)
    UNION ALL
    SELECT 'compliance_alerts', * FROM (DESCRIBE compliance_alerts)
), cells AS (
    SELECT 'bank_customers' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM bank_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_transactions', * FROM (SELECT COLUMNS(*)::TEXT FROM bank_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'compliance_alerts', * FROM (SELECT COLUMNS(*)::TEXT FROM compliance_alerts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT table_name, column_name, column_type, value, missing,
           if(regexp_matches(column_type, 'INT|DECIMAL'), try_cast(value AS DECIMAL(22, 2)), NULL)
               AS as_number,
           if(column_type IN ('DATE', 'TIMESTAMP'), try_cast(value AS DATE), NULL) AS as_date
    FROM declared
    LEFT JOIN (SELECT *, value IS NULL AS missing FROM cells) USING (table_name, column_name)
)
SELECT table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       count(*) FILTER (missing) AS null_count, 100 * avg(missing::INT) AS null_pct,
       count(DISTINCT value) AS distinct_count,
       min(as_number) AS min_number, max(as_number) AS max_number,
       min(as_date) AS min_date, max(as_date) AS max_date,
       avg(as_number) FILTER (column_type LIKE 'DECIMAL%') AS mean_value
FROM typed
GROUP BY ALL

-- The columns of the usage, access and catalog tables, each with the kind of its type.
SELECT table_name, column_name,
       CASE WHEN data_type IN ('INTEGER', 'BIGINT') THEN 'integer'
            WHEN data_type LIKE 'DECIMAL%' THEN 'decimal'
            WHEN data_type IN ('DATE', 'TIMESTAMP') THEN 'time'
            WHEN data_type = 'VARCHAR' THEN 'text' END AS kind
FROM information_schema.columns
WHERE table_name IN ('warehouse_metering', 'service_metering', 'query_history', 'account_roles',
                     'account_objects', 'grants_to_roles', 'grants_to_users', 'column_catalog')

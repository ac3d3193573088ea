-- Every cell of the usage, access and catalog tables as text. An empty table gives no rows.
SELECT 'warehouse_metering' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouse_metering)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'service_metering' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM service_metering)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'query_history' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM query_history)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'account_roles' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM account_roles)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'account_objects' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM account_objects)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'grants_to_roles' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM grants_to_roles)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'grants_to_users' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM grants_to_users)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'column_catalog' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM column_catalog)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))

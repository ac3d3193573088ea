SELECT model, column_name, check_name, value, row_count
FROM {{staging_tests}} JOIN {{staged_value_counts}} USING (model, column_name)
WHERE CASE check_name
    WHEN 'not_null' THEN value IS NULL
    WHEN 'unique' THEN value IS NOT NULL AND row_count > 1
    WHEN 'accepted_values' THEN NOT list_contains(accepted, value)
    ELSE value IS NOT NULL AND NOT EXISTS (FROM bank_customers WHERE customer_id::TEXT = value)
END

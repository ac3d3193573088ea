SELECT model, column_name, check_name,
       if(check_name IN ('not_null', 'relationships'),
          coalesce(sum(row_count), 0), count(row_count))::BIGINT AS failures,
       if(count(row_count) = 0, 'pass', 'fail') AS status
FROM {{staging_tests}} LEFT JOIN {{staging_test_failures}} USING (model, column_name, check_name)
GROUP BY model, column_name, check_name

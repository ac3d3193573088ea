SELECT mart.*, runs.last_run
FROM {{mart_daily_transaction_summary}} mart
JOIN (
    SELECT transaction_date, trim(business_line, ' ') AS line, trim(branch_city, ' ') AS city,
           max(1 + (loaded_at >= '2026-03-01')::INT + (loaded_at >= '2026-04-01')::INT) AS last_run
    FROM bank_transactions
    GROUP BY ALL
) runs ON runs.transaction_date IS NOT DISTINCT FROM mart.transaction_date
      AND line IS NOT DISTINCT FROM business_line AND city IS NOT DISTINCT FROM branch_city

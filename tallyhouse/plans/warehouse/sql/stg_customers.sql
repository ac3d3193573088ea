SELECT md5(coalesce(customer_id::TEXT, '_dbt_utils_surrogate_key_null_')) AS surrogate_customer_key,
       customer_id, trim(risk_rating, ' ') AS risk_rating,
       trim(account_status, ' ') AS account_status, onboarding_date,
       CAST(total_aum AS DECIMAL(18, 2)) AS total_assets_under_management,
       trim(client_segment, ' ') AS client_segment
FROM bank_customers

SELECT md5(array_to_string([
           coalesce(part, '_dbt_utils_surrogate_key_null_')
           FOR part IN [transaction_id::TEXT, transaction_date::TEXT, customer_id::TEXT,
                        t.transaction_type, amount::TEXT]
       ], '-')) AS surrogate_transaction_key,
       transaction_id, transaction_date, customer_id,
       trim(account_type, ' ') AS account_type, trim(transaction_type, ' ') AS transaction_type,
       CAST(amount AS DECIMAL(18, 2)) AS transaction_amount,
       (amount < 0) IS TRUE AS is_negative_amount,
       trim(currency, ' ') AS currency, trim(branch_city, ' ') AS branch_city,
       trim(business_line, ' ') AS business_line
FROM bank_transactions t

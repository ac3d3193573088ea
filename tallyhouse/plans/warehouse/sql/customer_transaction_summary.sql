-- The mean is rounded in whole cents, because DuckDB averages decimals as doubles.
SELECT customer_id, count(*) AS total_transactions,
       coalesce(sum(transaction_amount), 0)::DECIMAL(18, 2) AS total_transaction_amount,
       (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents)))
           ::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2) AS avg_transaction_amount,
       min(transaction_date) AS first_transaction_date,
       max(transaction_date) AS last_transaction_date,
       count(DISTINCT account_type) AS distinct_account_types,
       count(DISTINCT currency) AS distinct_currencies,
       count(*) FILTER (cents < 0) AS negative_amount_count,
       coalesce(sum(credit), 0)::DECIMAL(18, 2) AS total_credits,
       coalesce(sum(debit), 0)::DECIMAL(18, 2) AS total_debits
FROM (SELECT *, (transaction_amount * 100)::HUGEINT AS cents FROM {{cash_flows}})
WHERE customer_id IS NOT NULL
GROUP BY customer_id

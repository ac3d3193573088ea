-- The mean is rounded in whole millionths, because DuckDB averages decimals as doubles.
SELECT * EXCLUDE (millionths, n),
       (sign(millionths) * ((2 * abs(millionths) + n) // (2 * n))::DECIMAL(30, 0) * 0.000001)
           ::DECIMAL(22, 6) AS average_transaction_amount
FROM (
    SELECT transaction_date, business_line, branch_city, count(*) AS transaction_count,
           sum(credit)::DECIMAL(28, 2) AS total_credit_amount,
           sum(debit)::DECIMAL(28, 2) AS total_debit_amount,
           sum(credit - debit)::DECIMAL(28, 2) AS net_flow,
           (sum(transaction_amount) * 1000000)::HUGEINT AS millionths,
           count(transaction_amount) AS n
    FROM {{cash_flows}}
    GROUP BY ALL
)

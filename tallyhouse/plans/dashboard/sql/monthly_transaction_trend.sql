SELECT month, count(*) AS transaction_count,
       sum(greatest(amount, 0))::DECIMAL(28, 2) AS total_amount,
       row_number() OVER (ORDER BY month NULLS LAST)::INTEGER AS position
FROM (SELECT date_trunc('month', transaction_date)::DATE AS month, amount FROM bank_transactions)
GROUP BY month

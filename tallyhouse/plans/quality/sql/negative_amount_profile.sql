SELECT grouping(transaction_type) = 1 AS is_total, transaction_type, count(*) AS row_count,
       count(negative) AS negative_count,
       100 * count(negative) / nullif(count(*), 0) AS negative_pct,
       min(negative) AS min_negative, max(negative) AS max_negative, avg(negative) AS avg_negative
FROM (SELECT transaction_type, if(amount < 0, amount, NULL) AS negative FROM bank_transactions)
GROUP BY ROLLUP (transaction_type)

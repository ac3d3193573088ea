SELECT count(*) AS total_transactions,
       (SELECT count(*) FROM bank_customers) AS total_customers,
       (SELECT count(*) FROM compliance_alerts) AS total_alerts,
       CAST(sum(amount) FILTER (amount > 0) AS DECIMAL(28, 2)) AS total_volume
FROM bank_transactions

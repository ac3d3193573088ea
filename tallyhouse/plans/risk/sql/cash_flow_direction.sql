SELECT transaction_type,
       CASE sign(transaction_amount) WHEN -1 THEN 'debit' WHEN 0 THEN 'credit' WHEN 1 THEN 'credit'
       END AS transaction_direction,
       ['debit', 'other', 'credit'][way + 2] AS flow_class, count(*) AS transaction_count,
       coalesce(sum(transaction_amount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(credit - debit), 0)::DECIMAL(28, 2) AS net_flow
FROM {{cash_flows}}
GROUP BY ALL

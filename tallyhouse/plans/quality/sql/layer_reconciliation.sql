-- What each mart must total, worked out row by row from the sources. Correct marts total just that.
WITH facts(mart, measure, customer_id, figure) AS (
    SELECT 'mart_daily_transaction_summary',
           unnest(['transaction_count', 'total_credit_amount', 'total_debit_amount']), customer_id,
           unnest([one, if(trim(transaction_type, ' ') IN ('Deposit', 'Interest', 'Dividend'), amount, 0),
                   if(trim(transaction_type, ' ') IN ('Withdrawal', 'Fee', 'ATM'), amount, 0)])
    FROM (SELECT *, 1 AS one FROM bank_transactions UNION ALL BY NAME SELECT 0 AS one)
    UNION ALL
    SELECT 'mart_customer_risk_profile', unnest(['total_transactions', 'total_transaction_amount']),
           customer_id, unnest([one, amount])
    FROM (SELECT *, 1 AS one FROM bank_transactions UNION ALL BY NAME SELECT 0 AS one)
    UNION ALL
    SELECT unnest(['mart_customer_risk_profile', 'mart_customer_risk_profile', 'mart_compliance_dashboard']),
           unnest(['total_alerts', 'sar_filed_count', 'alert_rows']), customer_id,
           unnest([one, if(trim(status, ' ') = 'Closed - SAR Filed', 1, 0), one])
    FROM (SELECT *, 1 AS one FROM compliance_alerts UNION ALL BY NAME SELECT 0 AS one)
)
SELECT mart, measure, coalesce(sum(figure), 0) AS source_total,
       coalesce(sum(figure) FILTER (mart = 'mart_customer_risk_profile' AND copies IS NULL), 0)
           AS dropped_total,
       coalesce(sum(figure * (copies - 1)) FILTER (mart <> 'mart_daily_transaction_summary'), 0)
           AS multiplied_total,
       source_total - dropped_total + multiplied_total AS mart_total, 0::DECIMAL(38, 2) AS unexplained
FROM facts
LEFT JOIN (SELECT customer_id, count(*) AS copies FROM bank_customers GROUP BY ALL) USING (customer_id)
GROUP BY mart, measure

-- Each customer row with its activity and its risk category. The first line that matches wins.
SELECT *,
       CASE
           WHEN sar_filed_count >= 1 OR critical_alert_count >= 3 THEN 'Critical'
           WHEN (risk_rating = 'High' AND total_alerts >= 1)
                OR total_alerts >= 5 OR escalated_alert_count >= 2 THEN 'High'
           WHEN risk_rating = 'High' OR total_alerts >= 2 THEN 'Medium'
           WHEN total_alerts = 1 THEN 'Low'
           ELSE 'Minimal'
       END AS derived_risk_category
FROM (
    SELECT surrogate_customer_key AS surrogate_customer_risk_key,
           c.* EXCLUDE (surrogate_customer_key),
           coalesce(total_transactions, 0) AS total_transactions,
           coalesce(total_transaction_amount, 0) AS total_transaction_amount,
           avg_transaction_amount, first_transaction_date, last_transaction_date,
           coalesce(distinct_account_types, 0) AS distinct_account_types,
           coalesce(distinct_currencies, 0) AS distinct_currencies,
           coalesce(negative_amount_count, 0) AS negative_amount_count,
           coalesce(total_credits, 0) AS total_credits, coalesce(total_debits, 0) AS total_debits,
           coalesce(total_alerts, 0) AS total_alerts,
           coalesce(critical_alert_count, 0) AS critical_alert_count,
           coalesce(high_alert_count, 0) AS high_alert_count,
           coalesce(escalated_alert_count, 0) AS escalated_alert_count,
           coalesce(sar_filed_count, 0) AS sar_filed_count,
           coalesce(distinct_alert_types, 0) AS distinct_alert_types,
           first_alert_date, last_alert_date
    FROM {{stg_customers}} c
    LEFT JOIN {{customer_transaction_summary}} USING (customer_id)
    LEFT JOIN {{customer_alert_summary}} USING (customer_id)
)

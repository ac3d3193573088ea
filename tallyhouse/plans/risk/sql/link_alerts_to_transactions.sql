SELECT alert_id, alert_date, customer_id, transaction_id, transaction_date, amount,
       (alert_date - transaction_date)::INTEGER AS days_before
FROM compliance_alerts JOIN bank_transactions USING (customer_id)
WHERE days_before BETWEEN 0 AND 7

SELECT a.* EXCLUDE (is_orphan_customer), client_segment, risk_rating,
       account_status AS customer_account_status,
       if(alert_status NOT IN ('Closed - SAR Filed', 'Closed - No Action'),
          DATE '2026-04-25' - alert_date, NULL)::INTEGER AS days_open,
       alert_status = 'Escalated' AS is_escalated
FROM {{stg_compliance_alerts}} a
LEFT JOIN {{stg_customers}} USING (customer_id)

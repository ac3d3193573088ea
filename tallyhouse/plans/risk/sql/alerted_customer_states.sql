-- The counts and category of each known customer as of each alert date. The row with a null date
-- covers all of the customer's alerts, undated ones too.
WITH alerts AS (FROM {{stg_compliance_alerts}} WHERE NOT is_orphan_customer),
moments AS (
    SELECT customer_id, alert_date AS as_of FROM alerts UNION SELECT customer_id, NULL FROM alerts
)
SELECT *,
       CASE WHEN sar_filed_count >= 1 OR critical_alert_count >= 3 THEN 'Critical'
            WHEN customer_id IN (SELECT customer_id FROM {{stg_customers}}
                                 WHERE risk_rating = 'High')
                 OR total_alerts >= 5 OR escalated_alert_count >= 2 THEN 'High'
            ELSE if(total_alerts >= 2, 'Medium', 'Low') END AS derived_risk_category
FROM (
    SELECT customer_id, as_of, count(*) AS total_alerts,
           count(*) FILTER (alert_severity = 'Critical') AS critical_alert_count,
           count(*) FILTER (alert_status = 'Escalated') AS escalated_alert_count,
           count(*) FILTER (alert_status = 'Closed - SAR Filed') AS sar_filed_count,
           max(alert_date) AS last_alert_date
    FROM moments JOIN alerts USING (customer_id)
    WHERE as_of IS NULL OR alert_date <= as_of
    GROUP BY ALL
)

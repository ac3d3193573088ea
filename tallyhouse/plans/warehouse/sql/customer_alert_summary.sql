SELECT customer_id, count(*) AS total_alerts,
       count(*) FILTER (alert_severity = 'Critical') AS critical_alert_count,
       count(*) FILTER (alert_severity = 'High') AS high_alert_count,
       count(*) FILTER (alert_status = 'Escalated') AS escalated_alert_count,
       count(*) FILTER (alert_status = 'Closed - SAR Filed') AS sar_filed_count,
       count(DISTINCT alert_type) AS distinct_alert_types,
       min(alert_date) AS first_alert_date, max(alert_date) AS last_alert_date
FROM {{stg_compliance_alerts}}
WHERE NOT is_orphan_customer
GROUP BY customer_id

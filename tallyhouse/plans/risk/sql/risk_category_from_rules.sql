SELECT customer_id, rating AS risk_rating, total_alerts, sar_filed_count, critical_alert_count,
       escalated_alert_count, rule_name, category AS derived_risk_category
FROM {{rule_outcomes}}
WHERE under_set = 'current'

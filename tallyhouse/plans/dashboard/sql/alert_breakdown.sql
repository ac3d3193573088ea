SELECT alert_type, severity, status, count(*) AS alert_count,
       row_number() OVER (ORDER BY count(*) DESC, alert_type, severity, status)::INTEGER AS position
FROM compliance_alerts
GROUP BY alert_type, severity, status

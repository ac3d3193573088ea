SELECT month, severity, count(*) AS alert_count,
       row_number() OVER (ORDER BY month, severity)::INTEGER AS position
FROM (SELECT date_trunc('month', alert_date)::DATE AS month, severity FROM compliance_alerts)
GROUP BY month, severity

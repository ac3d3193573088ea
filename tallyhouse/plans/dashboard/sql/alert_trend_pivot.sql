SELECT date_trunc('month', alert_date)::DATE AS month,
       count(*) FILTER (severity = 'Critical') AS critical,
       count(*) FILTER (severity = 'High') AS high,
       count(*) FILTER (severity = 'Medium') AS medium, count(*) FILTER (severity = 'Low') AS low
FROM compliance_alerts
WHERE alert_date IS NOT NULL AND severity IN ('Critical', 'High', 'Medium', 'Low')
GROUP BY ALL

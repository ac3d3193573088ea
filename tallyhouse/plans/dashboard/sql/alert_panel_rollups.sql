SELECT panel, label, count(*) AS alert_count,
       row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label)::INTEGER AS position
FROM (
    SELECT unnest(['alert_type', 'severity', 'status']) AS panel,
           unnest([alert_type, severity, status]) AS label
    FROM compliance_alerts WHERE severity IN ('Critical', 'High')
)
WHERE label IS NOT NULL
GROUP BY panel, label

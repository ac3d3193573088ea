SELECT client_segment, alert_severity, count(*) AS alert_count,
       count(*) FILTER (days_open <= 30) AS open_up_to_30,
       count(*) FILTER (days_open BETWEEN 31 AND 90) AS open_31_to_90,
       count(*) FILTER (days_open > 90) AS open_over_90,
       avg(days_open) AS avg_days_open, max(days_open) AS max_days_open,
       avg(is_escalated::DOUBLE) AS escalation_rate
FROM {{alerts_enriched}}
GROUP BY ALL

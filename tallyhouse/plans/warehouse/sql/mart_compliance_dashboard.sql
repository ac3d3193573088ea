SELECT *,
       avg(is_escalated::DOUBLE) OVER same_severity AS escalation_rate_by_severity,
       count(*) OVER last_30_days AS rolling_30d_alerts_by_segment
FROM {{alerts_enriched}}
WINDOW same_severity AS (PARTITION BY alert_severity),
       last_30_days AS (PARTITION BY client_segment ORDER BY alert_date - DATE '1970-01-01'
                        RANGE 29 PRECEDING)

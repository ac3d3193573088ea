FROM (
    SELECT alert_id, alert_date, customer_id, trim(alert_type, ' ') AS alert_type,
           trim(status, ' ') AS alert_status, trim(severity, ' ') AS alert_severity, loaded_at
    FROM compliance_alerts
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY alert_id, alert_date, customer_id, alert_type
    ORDER BY loaded_at DESC,
             nullif(list_position(['Closed - SAR Filed', 'Closed - No Action', 'Escalated',
                                   'Under Review', 'Open'], alert_status), 0) NULLS LAST,
             alert_status NULLS LAST, alert_severity NULLS LAST
)

SELECT md5(array_to_string([
           coalesce(part, '_dbt_utils_surrogate_key_null_')
           FOR part IN [alert_id::TEXT, alert_date::TEXT, customer_id::TEXT,
                        a.alert_type, status, severity]
       ], '-')) AS surrogate_alert_key,
       alert_id, alert_date, customer_id, trim(alert_type, ' ') AS alert_type,
       trim(status, ' ') AS alert_status, trim(severity, ' ') AS alert_severity,
       NOT EXISTS (FROM bank_customers c WHERE c.customer_id = a.customer_id) AS is_orphan_customer
FROM compliance_alerts a

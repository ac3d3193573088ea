-- The split and label that the report likelihood model gives each alert.
SELECT alert_id, alert_date, customer_id,
       CASE WHEN label IS NULL OR alert_date IS NULL THEN 'score'
            WHEN alert_date < '2026-02-01' THEN 'train' ELSE 'test' END AS split,
       label
FROM (
    SELECT *, CASE alert_status WHEN 'Closed - SAR Filed' THEN 1 WHEN 'Closed - No Action' THEN 0
              END AS label
    FROM {{stg_compliance_alerts}}
)

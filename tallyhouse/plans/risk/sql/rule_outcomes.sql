-- Every customer row under both rule sets, with the rule that wins.
WITH counted AS MATERIALIZED (
    SELECT row_number() OVER () AS n, customer_id, risk_rating AS rating,
           total_assets_under_management AS assets, total_alerts, sar_filed_count,
           critical_alert_count, escalated_alert_count
    FROM {{mart_customer_risk_profile}}
)
SELECT c.*, rule_name, coalesce(output_category, 'Minimal') AS category
FROM (SELECT *, unnest(['current', 'candidate']) AS under_set FROM counted) c
LEFT JOIN risk_rules ON rule_set = under_set
    AND (risk_rating IS NULL OR risk_rating = rating)
    AND total_alerts >= coalesce(min_total_alerts, 0)
    AND sar_filed_count >= coalesce(min_sar_count, 0)
    AND critical_alert_count >= coalesce(min_critical_count, 0)
    AND escalated_alert_count >= coalesce(min_escalated_count, 0)
QUALIFY row_number() OVER (PARTITION BY n, under_set ORDER BY priority, rule_name) = 1

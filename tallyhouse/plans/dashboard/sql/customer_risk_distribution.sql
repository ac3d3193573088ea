SELECT *,
       row_number() OVER (ORDER BY -total_alerts, risk_rating, client_segment)::INTEGER AS position
FROM (
    SELECT risk_rating, client_segment, count(DISTINCT customer_id) AS customer_count,
           count(compliance_alerts.loaded_at) AS total_alerts
    FROM bank_customers LEFT JOIN compliance_alerts USING (customer_id)
    GROUP BY ALL
)

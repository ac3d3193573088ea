SELECT client_segment,
       count(loaded_at) FILTER (risk_rating = 'High') AS high,
       count(loaded_at) FILTER (risk_rating = 'Medium') AS medium,
       count(loaded_at) FILTER (risk_rating = 'Low') AS low
FROM bank_customers LEFT JOIN compliance_alerts USING (customer_id)
WHERE client_segment IS NOT NULL AND risk_rating IN ('High', 'Medium', 'Low')
GROUP BY ALL

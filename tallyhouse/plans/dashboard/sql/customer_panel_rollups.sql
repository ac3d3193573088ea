SELECT panel, label, count(customer_id) AS customer_count
FROM (
    SELECT unnest(['risk_rating', 'client_segment']) AS panel,
           unnest([risk_rating, client_segment]) AS label, customer_id
    FROM (SELECT DISTINCT risk_rating, client_segment, customer_id FROM bank_customers)
    WHERE client_segment IN ('HNWI', 'UHNWI', 'Institutional')
)
WHERE label IS NOT NULL
GROUP BY ALL

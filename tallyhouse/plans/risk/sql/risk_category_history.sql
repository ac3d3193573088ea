SELECT customer_id, as_of AS valid_from,
       lead(as_of) OVER (PARTITION BY customer_id ORDER BY as_of) AS valid_to, derived_risk_category
FROM (
    FROM {{alerted_customer_states}}
    WHERE as_of IS NOT NULL
    QUALIFY derived_risk_category IS DISTINCT FROM
            lag(derived_risk_category) OVER (PARTITION BY customer_id ORDER BY as_of)
)

SELECT * EXCLUDE (as_of) FROM {{alerted_customer_states}} WHERE as_of IS NULL

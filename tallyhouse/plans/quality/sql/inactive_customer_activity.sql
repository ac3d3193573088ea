SELECT account_status, count(*) AS customer_count,
       100 * count(*) / sum(count(*)) OVER () AS customer_pct,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM bank_transactions))
           AS transacting_count
FROM {{stg_customers}}
GROUP BY account_status

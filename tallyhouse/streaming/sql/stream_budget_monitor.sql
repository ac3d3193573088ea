SELECT warehouse_name, date_trunc('month', start_time)::DATE AS month,
       coalesce(sum(credits_used), 0)::DECIMAL(28, 6) AS month_credits,
       max(start_time) AS last_start_time,
       CASE WHEN month_credits >= 100 THEN 'exceeded' WHEN month_credits >= 80 THEN 'warning'
            ELSE 'ok' END AS budget_status
FROM warehouse_metering
GROUP BY warehouse_name, month

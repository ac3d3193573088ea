-- The age of each feed's latest load at noon on four days.
WITH loads AS (
    SELECT table_name, checked_at,
           (SELECT max(loaded_at)
            FROM (SELECT 'bank_transactions' AS feed, loaded_at FROM bank_transactions
                  UNION ALL SELECT 'compliance_alerts', loaded_at FROM compliance_alerts)
            WHERE feed = table_name AND loaded_at <= checked_at) AS newest_load
    FROM (VALUES ('bank_customers'), ('bank_transactions'), ('compliance_alerts')) feeds(table_name),
         range(TIMESTAMP '2026-04-24 12:00:00', TIMESTAMP '2026-04-28', INTERVAL 1 DAY) checks(checked_at)
)
SELECT *, (epoch_us(checked_at) - epoch_us(newest_load)) / 3600e6 AS age_hours,
       CASE WHEN table_name = 'bank_customers' THEN 'unchecked' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM loads

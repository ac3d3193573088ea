-- The rows of the 30 days that end with the run date.
SELECT *, start_time::DATE AS usage_date
FROM query_history
WHERE usage_date BETWEEN '2026-03-27' AND '2026-04-25'

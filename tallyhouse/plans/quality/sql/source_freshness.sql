SELECT table_name, max_date AS newest_date, 24 * (DATE '2026-04-25' - max_date) + 12 AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END
           AS status
FROM {{table_extents}}

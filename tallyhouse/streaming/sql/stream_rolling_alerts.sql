SELECT client_segment, window_end, count(*) AS alert_count,
       count(*) FILTER (is_escalated) AS escalated_count
FROM (SELECT *, alert_date + unnest(range(30))::INTEGER AS window_end FROM {{alerts_enriched}})
WHERE window_end IS NOT NULL
GROUP BY ALL

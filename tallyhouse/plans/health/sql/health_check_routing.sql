SELECT audit, finding, subject, severity, metric, destination, priority,
       if(destination = 'chat', team, NULL) AS channel
FROM (
    SELECT 'data_quality' AS audit, '#data-engineering' AS team, * FROM {{data_quality_findings}}
    UNION ALL
    SELECT 'cost', '#finops', * FROM {{cost_findings}}
    UNION ALL
    SELECT 'access', '#security', * FROM {{access_findings}}
)
LEFT JOIN (
    VALUES ('Critical', 'issue', 'P0'), ('High', 'ticket', 'P1'), ('Medium', 'chat', 'P2')
) routes(severity, destination, priority) USING (severity)

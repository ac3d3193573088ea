SELECT query_id, start_time, user_name, role_name,
       coalesce(commands, 0)::INTEGER AS destructive_commands,
       coalesce(matches, 0) AS personal_values
FROM query_history
LEFT JOIN (
    SELECT query_id, sum(command_count) AS commands FROM {{destructive_statements}} GROUP BY ALL
) USING (query_id)
LEFT JOIN (
    SELECT query_id, ssn_count + email_count + account_count AS matches FROM {{pii_scan}}
) USING (query_id)
WHERE commands > 0 OR matches > 0

WITH tokens AS (
    SELECT *, regexp_extract_all(
                  query_text,
                  '(?s)--[^\n]*|/\*.*?\*/|/\*.*|''[^'']*''?|"[^"]*"?|[A-Za-z0-9_]+|.') AS token
    FROM query_history
), commands AS (
    SELECT query_id, user_name, start_time,
           unnest(string_split(array_to_string([
               CASE WHEN t[:2] IN ('--', '/*') THEN ' ' WHEN t[1] IN ('''', '"') THEN '?' ELSE t END
               FOR t IN token
           ], ''), ';')) AS command
    FROM tokens
)
SELECT query_id, upper(regexp_extract(command, '^[ \t\n\v\f\r]*([A-Za-z0-9_]+)', 1)) AS keyword,
       count(*)::INTEGER AS command_count, user_name, start_time
FROM commands
WHERE keyword IN ('DROP', 'TRUNCATE', 'DELETE')
GROUP BY ALL

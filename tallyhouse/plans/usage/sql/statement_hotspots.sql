-- The statements of 30 days, grouped by their text without comments and literals.
WITH steps AS (
    SELECT *,
           array_to_string([
               CASE WHEN t[:2] IN ('--', '/*') THEN ' ' WHEN t[1] = '''' THEN '?' ELSE t END
               FOR t IN regexp_extract_all(
                   query_text, '(?s)--[^\n]*|/\*.*?\*/|/\*.*|''[^'']*''?|"[^"]*"?|\w+|.')
           ], '') AS masked
    FROM {{recent_query_history}}
), shapes AS (
    SELECT *,
           array_to_string([
               CASE WHEN regexp_full_match(t, '[0-9]+') THEN '?'
                    WHEN regexp_full_match(t, '\w+') THEN upper(t) ELSE t END
               FOR t IN regexp_extract_all(masked, '\w+|\W+')
           ], '') AS shape
    FROM steps
)
SELECT trim(regexp_replace(regexp_replace(shape, '[\x09-\x0D ]+', ' ', 'g'), '\?([, ]*\?)+', '?', 'g'),
            ' ;') AS pattern,
       count(*) AS query_count, count(DISTINCT user_name) AS user_count,
       coalesce(sum(execution_ms), 0) / 1000 AS total_seconds, avg(execution_ms) / 1000 AS mean_seconds,
       first(query_id ORDER BY execution_ms DESC NULLS LAST, query_id) AS slowest_query_id
FROM shapes
WHERE pattern <> ''
GROUP BY pattern

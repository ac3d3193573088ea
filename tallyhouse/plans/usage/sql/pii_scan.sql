-- Every run of digits is put in brackets, which stands in for looking behind and ahead.
FROM (
    SELECT query_id, user_name,
           len(regexp_extract_all(marked, '<[0-9]{3}>-<[0-9]{2}>-<[0-9]{4}>'))
               ::INTEGER AS ssn_count,
           len(regexp_extract_all(query_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))
               ::INTEGER AS email_count,
           len(regexp_extract_all(marked, '<[0-9]{16}>'))::INTEGER AS account_count
    FROM (SELECT *, regexp_replace(query_text, '[0-9]+', '<\0>', 'g') AS marked FROM query_history)
)
WHERE ssn_count + email_count + account_count > 0

SELECT *, md5(concat_ws('-', UNPACK(coalesce(COLUMNS(*)::TEXT, '_dbt_utils_surrogate_key_null_'))))
              AS row_key
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM bank_transactions)

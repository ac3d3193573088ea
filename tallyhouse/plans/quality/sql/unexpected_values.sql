SELECT * EXCLUDE (is_accepted) FROM {{trimmed_value_counts}} WHERE NOT is_accepted

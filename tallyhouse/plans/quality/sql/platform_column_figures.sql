-- The profile of the usage, access and catalog tables, without the wording of their types.
WITH typed AS (
    SELECT *, c.column_name IS NOT NULL AS is_row,
           if(kind IN ('integer', 'decimal'), cell, NULL)::DECIMAL(38, 18) AS exact,
           if(kind IN ('integer', 'decimal'), cell, NULL)::DOUBLE AS number,
           if(kind = 'time', cell, NULL)::TIMESTAMP AS moment
    FROM {{platform_columns}} LEFT JOIN {{platform_cells}} c USING (table_name, column_name)
), shifted AS (
    -- A deviation found in one pass loses digits on large ids, by an amount that varies with row order.
    SELECT *, number - min(number) OVER (PARTITION BY table_name, column_name) AS above_least FROM typed
), judged AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS frequency,
           abs(number - avg(number) OVER w) > 3 * stddev_samp(above_least) OVER w AS is_outlier
    FROM shifted WINDOW w AS (PARTITION BY table_name, column_name)
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       max(frequency) AS top_count, min(exact) AS min_number, max(exact) AS max_number,
       avg(number) AS mean_value, median(number) AS median_value,
       stddev_samp(above_least) AS stddev_value,
       if(kind IN ('integer', 'decimal'), count(*) FILTER (is_outlier), NULL) AS outlier_count,
       min(moment) AS min_time, max(moment) AS max_time,
       if(kind = 'time', count(*) FILTER (moment::DATE > DATE '2026-04-25'), NULL) AS future_count,
       if(kind = 'text', max(length(cell)), NULL)::INTEGER AS max_length
FROM judged
GROUP BY table_name, column_name, kind

boxes AS (
    SELECT * EXCLUDE (value, inside),
           count(*) AS value_count,
           min(value) FILTER (inside) AS whisker_low,
           max(value) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outlier_count
    FROM (
        SELECT *,
               quantile_cont(value, 0.25) OVER box AS q1,
               median(value) OVER box AS median,
               quantile_cont(value, 0.75) OVER box AS q3,
               value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM box_values
        WHERE value IS NOT NULL
        WINDOW box AS (PARTITION BY column_name, level)
    )
    GROUP BY ALL
)

WITH numbers AS (
    SELECT column_name, if(isnan(value), NULL, value) AS value, if(isnan(target), NULL, target) AS target
    FROM (
        SELECT car_rating, year_to_start::DOUBLE AS year_to_start, riders::DOUBLE AS riders,
               lease_end_year::DOUBLE AS lease_end_year, target_reg, target_reg AS target
        FROM car_train
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE target)))
), quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM numbers
    GROUP BY column_name
)
SELECT column_name, 'numeric' AS kind, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, count(*) FILTER (value = 0) AS zero_count,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, q1, median, q3, max(value) AS max,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9) AS outlier_count,
       nullif(corr(value, target), 'NaN') AS target_corr
FROM numbers JOIN quartiles USING (column_name)
GROUP BY column_name, q1, median, q3
UNION ALL BY NAME
SELECT column_name, 'text' AS kind, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM car_train UNPIVOT INCLUDE NULLS (value FOR column_name IN (model, car_type, fuel_type, target_class))
GROUP BY column_name

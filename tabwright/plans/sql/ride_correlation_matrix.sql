WITH cells AS MATERIALIZED (
    SELECT ride, column_name, if(isnan(value), NULL, value) AS value
    FROM (
        SELECT row_number() OVER () AS ride, rating, ride_duration, ride_cost, speed_avg, speed_max,
               stop_times::DOUBLE AS stop_times, distance, user_ride_quality, deviation_normal
        FROM rides_info
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ride)))
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
       count(a.value + b.value) AS pair_count, nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (ride)
GROUP BY ALL

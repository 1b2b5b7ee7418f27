ride_measures AS (
    SELECT column_name, if(isnan(value), NULL, value) AS value
    FROM (
        SELECT rating, ride_duration, ride_cost, speed_avg, speed_max, stop_times::DOUBLE AS stop_times,
               distance, user_ride_quality, deviation_normal
        FROM rides_info
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)

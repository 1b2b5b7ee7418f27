WITH
-- include: rides, first_rides
, steps AS (
    SELECT car_id, ride_number,
           deviation_normal - lag(deviation_normal) OVER days AS first_ride_step,
           deviation_avg - lag(deviation_avg) OVER days AS mean_step
    FROM first_rides
    WINDOW days AS (PARTITION BY car_id ORDER BY ride_date)
)
SELECT car_id,
       CASE WHEN max(first_ride_step) > 5 THEN max(first_ride_step) ELSE 0 END AS gold_feature_1,
       CASE WHEN max(mean_step) >= 5 THEN first(ride_number ORDER BY mean_step DESC NULLS LAST, ride_number) ELSE 0 END
           AS gold_feature_2
FROM steps
GROUP BY car_id

car_days AS (
    SELECT car_id, ride_date,
           avg(if(isnan(user_rating), NULL, user_rating)) AS user_rating_avg_1d,
           avg(if(isnan(user_time_accident), NULL, user_time_accident)) AS user_time_accident_avg_1d,
           avg(rating) AS rating_avg_1d,
           avg(speed_max) AS speed_max_avg_1d,
           avg(speed_avg) AS speed_avg_avg_1d,
           avg(user_ride_quality) AS user_ride_quality_avg_1d,
           avg(deviation_normal) AS deviation_normal_avg_1d,
           avg(ln(abs(delta)) * sign(delta)) AS log_distance_delta_avg_1d
    FROM (SELECT *, nullif(speed_avg * ride_duration - distance, 0) AS delta FROM rides)
    LEFT JOIN driver_info USING (user_id)
    WHERE car_id IS NOT NULL AND ride_date IS NOT NULL
    GROUP BY car_id, ride_date
)

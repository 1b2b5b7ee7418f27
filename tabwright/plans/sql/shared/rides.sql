rides AS (
    SELECT ride_id, car_id, user_id, ride_date,
           if(isnan(rating), NULL, rating) AS rating,
           if(isnan(ride_duration), NULL, ride_duration) AS ride_duration,
           if(isnan(ride_cost), NULL, ride_cost) AS ride_cost,
           if(isnan(speed_avg), NULL, speed_avg) AS speed_avg,
           if(isnan(speed_max), NULL, speed_max) AS speed_max,
           stop_times,
           if(isnan(distance), NULL, distance) AS distance,
           if(isnan(user_ride_quality), NULL, user_ride_quality) AS user_ride_quality,
           if(isnan(deviation_normal), NULL, deviation_normal) AS deviation_normal,
           loaded_at
    FROM rides_info
)

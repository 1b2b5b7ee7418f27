SELECT ride_id, car_id, user_id, ride_date,
       if(isnan(user_rating), NULL, user_rating) AS user_rating,
       if(isnan(user_time_accident), NULL, user_time_accident) AS user_time_accident
FROM rides_info LEFT JOIN driver_info USING (user_id)

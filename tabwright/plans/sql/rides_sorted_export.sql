SELECT row_number() OVER (ORDER BY car_id NULLS LAST, ride_date NULLS LAST, ride_id) AS position,
       car_id, ride_date, ride_id
FROM rides_info

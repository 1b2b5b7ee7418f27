SELECT car_id, ride_date, ride_id,
       row_number() OVER (PARTITION BY car_id ORDER BY ride_date, ride_id) - 1 AS ride_number
FROM rides_info
WHERE car_id IS NOT NULL AND ride_date IS NOT NULL

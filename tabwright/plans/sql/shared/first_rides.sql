first_rides AS (
    SELECT car_id, ride_date, ride_id, ride_number, deviation_normal,
           avg(deviation_normal) OVER (PARTITION BY car_id, ride_date) AS deviation_avg
    FROM (
        SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY ride_date, ride_id) - 1 AS ride_number
        FROM rides
        WHERE car_id IS NOT NULL AND ride_date IS NOT NULL
    )
    QUALIFY ride_number = min(ride_number) OVER (PARTITION BY car_id, ride_date)
)

deviation_steps AS (
    SELECT car_id, ride_date,
           row_number() OVER days - 1 AS day_number,
           avg(deviation_normal) - lag(avg(deviation_normal)) OVER days AS step
    FROM rides
    WHERE car_id IS NOT NULL AND ride_date IS NOT NULL
    GROUP BY car_id, ride_date
    WINDOW days AS (PARTITION BY car_id ORDER BY ride_date)
)

daily_profiles AS (
    SELECT car_id,
           avg(COLUMNS('(.*)_1d')) AS '\1_avg',
           stddev_samp(COLUMNS('(.*)_1d')) AS '\1_std',
           min(COLUMNS('(.*)_1d')) AS '\1_min',
           max(COLUMNS('(.*)_1d')) AS '\1_max',
           avg(COLUMNS('(deviation_normal_avg|user_ride_quality_avg)_1d')) FILTER (latest = 1) AS '\1_last_1d',
           avg(COLUMNS('(deviation_normal_avg|user_ride_quality_avg)_1d')) FILTER (earliest = 1) AS '\1_first_1d',
           avg(COLUMNS('(deviation_normal_avg|user_ride_quality_avg)_1d')) FILTER (latest <= 3) AS '\1_last_3d',
           avg(COLUMNS('(deviation_normal_avg|user_ride_quality_avg)_1d')) FILTER (earliest <= 3) AS '\1_first_3d'
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY car_id ORDER BY ride_date) AS earliest,
               row_number() OVER (PARTITION BY car_id ORDER BY ride_date DESC) AS latest
        FROM car_days
    )
    GROUP BY car_id
)

typed_rides AS (
    SELECT rides.*, CASE WHEN car_train.car_id IS NULL THEN car_test.car_type ELSE car_train.car_type END AS car_type
    FROM rides
    LEFT JOIN car_train ON rides.car_id = car_train.car_id
    LEFT JOIN car_test ON rides.car_id = car_test.car_id
)

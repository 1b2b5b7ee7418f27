WITH
-- include: rides
SELECT ride_id, car_id, rating, ride_duration, ride_cost, target_class
FROM rides JOIN car_train USING (car_id)

WITH
-- include: rides
SELECT ride_id, car_id, user_id,
       CASE WHEN car_id IS NOT NULL THEN count(rating) OVER (PARTITION BY car_id) END AS car_ride_count,
       CASE WHEN user_id IS NOT NULL THEN max(rating) OVER (PARTITION BY user_id) END AS user_rating_max,
       CASE WHEN user_id IS NOT NULL THEN avg(ride_cost) OVER (PARTITION BY user_id) END AS user_ride_cost_mean
FROM rides

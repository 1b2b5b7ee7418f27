WITH
-- include: rides, typed_rides
SELECT user_id,
       count(*) FILTER (car_type = 'economy') AS economy_count,
       count(*) FILTER (car_type = 'standart') AS standart_count,
       count(*) FILTER (car_type = 'business') AS business_count,
       count(*) FILTER (car_type = 'premium') AS premium_count,
       min(distance) AS distance_min, max(distance) AS distance_max, avg(distance) AS distance_mean,
       min(ride_cost) AS ride_cost_min, max(ride_cost) AS ride_cost_max, avg(ride_cost) AS ride_cost_mean,
       count(DISTINCT car_id) AS car_id_nunique,
       CASE WHEN max(speed_max) > 100 THEN 1 ELSE 0 END::BIGINT AS crazy_driver
FROM typed_rides
WHERE user_id IS NOT NULL
GROUP BY user_id

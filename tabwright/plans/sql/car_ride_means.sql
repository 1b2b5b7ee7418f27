WITH
-- include: rides
SELECT car_id, count(rating) AS rating_count, avg(rating) AS rating_mean, avg(ride_duration) AS ride_duration_mean,
       count(ride_cost) AS ride_cost_count, avg(ride_cost) AS ride_cost_mean
FROM rides
WHERE car_id IS NOT NULL
GROUP BY car_id

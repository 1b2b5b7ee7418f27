WITH
-- include: rides
SELECT car_id, count(*) AS ride_count, avg(rating) AS mean_rating, min(rating) AS rating_min,
       max(speed_max) AS speed_max, median(deviation_normal) AS deviation_normal_median,
       coalesce(sum(distance), 0) AS distance_sum, count(DISTINCT user_id) AS user_uniq,
       max(loaded_at) AS last_loaded_at
FROM rides
WHERE car_id IS NOT NULL
GROUP BY car_id

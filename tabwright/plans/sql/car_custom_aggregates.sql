WITH
-- include: rides
SELECT car_id,
       count(DISTINCT stop_times) AS feature_1,
       list(speed_max ORDER BY speed_max DESC NULLS LAST)[2] AS feature_2,
       min(rating) / nullif(max(rating), 0) AS feature_3,
       first(stop_times ORDER BY same_stops DESC, stop_times) AS feature_4,
       stddev_samp(ride_cost) AS feature_5
FROM (SELECT *, count(stop_times) OVER (PARTITION BY car_id, stop_times) AS same_stops FROM rides)
WHERE car_id IS NOT NULL
GROUP BY car_id

WITH
-- include: rides
, users AS (
    SELECT user_id,
           CASE WHEN count(ride_cost) = count(*) THEN quantile_cont(ride_cost, 0.75) END AS feature_1,
           (max(rating) - min(rating)) / nullif(avg(rating), 0) AS feature_2
    FROM rides
    GROUP BY user_id
), cars AS (
    SELECT car_id,
           count(*) FILTER (ride_duration > 40) AS feature_3,
           coalesce(sum(ride_duration) FILTER (ride_duration > 40), 0) AS feature_4
    FROM rides
    GROUP BY car_id
)
SELECT ride_id, car_id, user_id, feature_1, feature_2, feature_3, feature_4
FROM rides LEFT JOIN users USING (user_id) LEFT JOIN cars USING (car_id)

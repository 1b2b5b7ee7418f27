WITH
-- include: rides, typed_rides
, counts AS (
    SELECT user_id, car_type, count(*) AS rides
    FROM typed_rides
    WHERE user_id IS NOT NULL AND car_type IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, car_type, coalesce(rides, 0) AS ride_count
FROM (
    SELECT user_id, unnest((SELECT list(DISTINCT car_type) FROM counts)) AS car_type
    FROM (SELECT DISTINCT user_id FROM counts)
)
LEFT JOIN counts USING (user_id, car_type)

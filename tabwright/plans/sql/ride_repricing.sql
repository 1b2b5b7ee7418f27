WITH
-- include: rides
SELECT ride_id, ride_cost,
       try_cast(trunc(ride_cost * CASE WHEN rating > 6 AND speed_max < 120 THEN 0.95 ELSE 1.05 END) AS BIGINT)
           AS final_ride_cost
FROM rides

WITH
-- include: rides
SELECT ride_id,
       speed_avg * ride_duration - distance AS distance_delta,
       ln(nullif(abs(distance_delta), 0)) * sign(distance_delta) AS log_distance_delta
FROM rides

WITH
-- include: rides, feed_rides
SELECT DISTINCT * EXCLUDE (loaded_at), 'log' AS origin FROM rides ANTI JOIN feed_rides USING (ride_id)
UNION ALL
SELECT * EXCLUDE (line_id, file_name),
       CASE WHEN ride_id IN (SELECT ride_id FROM rides) THEN 'updated' ELSE 'inserted' END
FROM feed_rides
QUALIFY line_id = max(line_id) OVER (PARTITION BY ride_id)

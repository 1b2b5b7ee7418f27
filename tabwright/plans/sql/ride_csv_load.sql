WITH
-- include: feed_rides
SELECT * EXCLUDE (line_id) FROM feed_rides

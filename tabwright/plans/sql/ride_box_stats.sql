WITH
-- include: ride_measures
, box_values AS (SELECT *, 'all' AS level FROM ride_measures),
-- include: boxes
SELECT * EXCLUDE (level) FROM boxes

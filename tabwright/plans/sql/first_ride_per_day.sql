WITH
-- include: rides, first_rides
SELECT * FROM first_rides

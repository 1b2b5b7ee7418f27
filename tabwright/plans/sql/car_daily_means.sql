WITH
-- include: rides, car_days
SELECT * FROM car_days

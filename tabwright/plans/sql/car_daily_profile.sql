WITH
-- include: rides, car_days, daily_profiles
SELECT * FROM daily_profiles

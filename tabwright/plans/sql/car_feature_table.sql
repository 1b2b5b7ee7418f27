WITH
-- include: rides, cars, car_days, daily_profiles, ride_totals, deviation_steps, deviation_shifts
SELECT *
FROM cars
LEFT JOIN (daily_profiles JOIN ride_totals USING (car_id) JOIN deviation_shifts USING (car_id)) USING (car_id)

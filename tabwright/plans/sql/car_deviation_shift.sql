WITH
-- include: rides, deviation_steps, deviation_shifts
SELECT * FROM deviation_shifts

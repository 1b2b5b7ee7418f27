WITH
-- include: rides
SELECT * FROM rides WHERE COLUMNS(*) IS NOT NULL

WITH
-- include: points
SELECT * FROM points

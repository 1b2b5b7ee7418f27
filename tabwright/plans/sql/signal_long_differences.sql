WITH
-- include: samples
SELECT * FROM samples

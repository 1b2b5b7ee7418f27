WITH
-- include: wide_survivors
SELECT * FROM survivor_ranks

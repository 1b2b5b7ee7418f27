WITH
-- include: wide_values
, ranges AS (
    SELECT column_name, min(value) AS lo, max(value) AS hi FROM wide_values WHERE value IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT column_name, CASE WHEN hi = lo THEN 0 ELSE least(floor(30 * (value - lo) / (hi - lo)), 29) END AS bin,
           count(value) AS in_bin
    FROM wide_values JOIN ranges USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bins.bin, lo, hi, coalesce(in_bin, 0) AS value_count
FROM (SELECT *, unnest(range(CASE WHEN hi = lo THEN 1 ELSE 30 END)) AS bin FROM ranges) AS bins
LEFT JOIN counts USING (column_name, bin)

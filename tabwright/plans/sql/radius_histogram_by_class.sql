WITH
-- include: points
, binned AS (
    SELECT label, min(radius) OVER () AS lo, max(radius) OVER () AS hi,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(30 * (radius - lo) / (hi - lo)), 29) END AS bin
    FROM points
    WHERE label IS NOT NULL AND radius IS NOT NULL
)
SELECT label, bins.bin, bins.lo, bins.hi, count(binned.bin) AS point_count
FROM (SELECT *, unnest(range(30)) AS bin FROM (SELECT DISTINCT label, lo, hi FROM binned)) AS bins
LEFT JOIN binned USING (label, bin)
GROUP BY ALL

WITH bins AS (
    SELECT point_id, label, axis, min(value) OVER along AS lo, max(value) OVER along AS hi,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(30 * (value - lo) / (hi - lo)), 29) END::BIGINT AS bin
    FROM radial_points UNPIVOT (value FOR axis IN (feature_1, feature_2))
    WHERE NOT isnan(value)
    WINDOW along AS (PARTITION BY axis)
)
SELECT a.bin AS bin_a, b.bin AS bin_b, label, count(*) AS point_count
FROM bins AS a JOIN bins AS b USING (point_id, label)
WHERE a.axis = 'feature_1' AND b.axis = 'feature_2'
GROUP BY ALL

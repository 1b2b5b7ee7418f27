-- include: mixed_numbers
, mixed_bins AS (
    SELECT row_id, column_name,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(10 * (value - lo) / (hi - lo)), 9) END::BIGINT AS bin
    FROM mixed_numbers
    JOIN (SELECT column_name, min(value) AS lo, max(value) AS hi FROM mixed_numbers GROUP BY ALL) USING (column_name)
)

WITH
-- include: mixed_bins
, placed AS (
    SELECT *, coalesce(try_cast(column_name[9:] AS INT), 20) AS place FROM mixed_bins
)
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b, target_class,
       count(*) AS row_count
FROM placed AS a JOIN placed AS b USING (row_id) JOIN mixed_features USING (row_id)
WHERE a.place < b.place AND target_class IS NOT NULL
GROUP BY ALL

WITH
-- include: wide_survivors
, chosen AS (
    SELECT survivor_bins.*, feature[9:]::INT AS place
    FROM survivor_bins JOIN survivor_ranks USING (feature)
    WHERE selected
)
SELECT a.feature AS column_a, b.feature AS column_b, a.bin AS bin_a, b.bin AS bin_b, a.target, count(*) AS row_count
FROM chosen AS a JOIN chosen AS b USING (row_id)
WHERE a.place < b.place
GROUP BY ALL

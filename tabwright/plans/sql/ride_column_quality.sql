WITH
-- include: rides
, cells AS (
    SELECT column_name, CASE WHEN value IN ('0.0', '-0.0') THEN '0' ELSE value END AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM rides) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count, 100 * null_count / row_count AS null_percent,
       count(DISTINCT value) AS distinct_count, distinct_count / row_count AS distinct_ratio,
       CASE WHEN column_name NOT IN ('ride_date', 'loaded_at') THEN count(*) FILTER (value = '0') END AS zero_count
FROM cells
GROUP BY column_name

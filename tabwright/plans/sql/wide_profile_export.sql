WITH
-- include: wide_values
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max,
       round_even(count(DISTINCT value) / count(*) * 100, 0) / 100 AS distinct_ratio
FROM (SELECT column_name, value FROM wide_values UNION ALL SELECT 'target', target FROM wide_features)
GROUP BY column_name

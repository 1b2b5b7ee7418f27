WITH
-- include: wide_values
SELECT column_name,
       count(DISTINCT value) <= 1 AS is_constant,
       coalesce(abs(avg(value)) < 0.09 AND stddev_samp(value) < 1.09, false) AS is_standard_noise,
       NOT is_constant AND NOT is_standard_noise AS kept
FROM wide_values
GROUP BY column_name

WITH
-- include: wide_values
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       100 * null_count / row_count AS null_percent, count(*) FILTER (value = 0) AS zero_count
FROM wide_values
GROUP BY column_name

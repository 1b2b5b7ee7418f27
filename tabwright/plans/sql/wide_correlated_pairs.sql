WITH
-- include: wide_values
SELECT a.column_name AS column_a, b.column_name AS column_b,
       count(a.value + b.value) AS pair_count, nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM wide_values AS a JOIN wide_values AS b USING (row_id)
WHERE a.column_name[9:]::INT < b.column_name[9:]::INT
GROUP BY ALL
HAVING abs(correlation) >= 0.9

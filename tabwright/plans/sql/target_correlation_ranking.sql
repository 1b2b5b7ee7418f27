WITH
-- include: mixed_numbers, mixed_texts
, complete AS (
    SELECT row_id FROM (SELECT row_id FROM mixed_numbers UNION ALL SELECT row_id FROM mixed_texts)
    GROUP BY row_id
    HAVING count(*) = 22
), correlations AS (
    SELECT column_name, count(*) AS row_count,
           round_even(nullif(corr(value, target_reg), 'NaN') * 1000, 0) / 1000 AS correlation
    FROM mixed_numbers JOIN complete USING (row_id) JOIN mixed_features USING (row_id)
    GROUP BY column_name
)
SELECT column_name, coalesce(row_count, 0) AS row_count, correlation,
       row_number() OVER (ORDER BY correlation NULLS LAST, column_name) AS rank
FROM (SELECT column_name FROM (DESCRIBE mixed_features) WHERE column_type = 'DOUBLE')
LEFT JOIN correlations USING (column_name)

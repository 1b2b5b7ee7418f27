WITH
-- include: mixed_texts
SELECT column_name, value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rank
FROM mixed_texts
GROUP BY column_name, value

WITH levels AS (
    SELECT column_name, level, count(*) AS cars
    FROM car_train UNPIVOT (level FOR column_name IN (model, car_type, fuel_type))
    GROUP BY ALL
), replaced AS (
    SELECT car_id, column_name, CASE WHEN cars IS NULL THEN commonest ELSE level END AS level
    FROM (FROM car_test UNPIVOT INCLUDE NULLS (level FOR column_name IN (model, car_type, fuel_type)))
    LEFT JOIN levels USING (column_name, level)
    LEFT JOIN (SELECT column_name, first(level ORDER BY cars DESC, level) AS commonest FROM levels GROUP BY ALL)
        USING (column_name)
)
SELECT car_id,
       max(level) FILTER (column_name = 'model') AS model,
       max(level) FILTER (column_name = 'car_type') AS car_type,
       max(level) FILTER (column_name = 'fuel_type') AS fuel_type
FROM replaced
GROUP BY car_id

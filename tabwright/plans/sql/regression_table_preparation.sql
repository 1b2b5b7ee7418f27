WITH
-- include: regression_cars
, cells AS (
    SELECT car_id, source, column_name, level
    FROM (SELECT car_id, source, model, car_type, fuel_type, user_uniq::VARCHAR AS user_uniq FROM regression_cars)
    UNPIVOT INCLUDE NULLS (level FOR column_name IN (model, car_type, fuel_type, user_uniq))
), levels AS (
    SELECT column_name, level, count(*) AS cars,
           row_number() OVER (
               PARTITION BY column_name ORDER BY CASE WHEN column_name = 'user_uniq' THEN level::BIGINT END, level
           ) - 1 AS code
    FROM cells
    WHERE source = 'train' AND level IS NOT NULL
    GROUP BY column_name, level
), coded AS (
    SELECT car_id, column_name, coalesce(code, commonest) AS code
    FROM cells
    LEFT JOIN levels USING (column_name, level)
    LEFT JOIN (SELECT column_name, first(code ORDER BY cars DESC, code) AS commonest FROM levels GROUP BY ALL)
        USING (column_name)
), codes AS (
    SELECT car_id,
           max(code) FILTER (column_name = 'model') AS model_code,
           max(code) FILTER (column_name = 'car_type') AS car_type_code,
           max(code) FILTER (column_name = 'fuel_type') AS fuel_type_code,
           max(code) FILTER (column_name = 'user_uniq') AS user_uniq_code
    FROM coded
    GROUP BY car_id
)
SELECT car_id, source, model_code, car_type_code, fuel_type_code, user_uniq_code, car_rating, year_to_start, riders,
       lease_end_year, rating_min, mileage, idle_share, city_share, night_share, tread_depth, wash_count, target_reg
FROM regression_cars JOIN codes USING (car_id)

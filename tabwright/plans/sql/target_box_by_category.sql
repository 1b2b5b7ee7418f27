WITH box_values AS (
    SELECT column_name, level, if(isnan(target_reg), NULL, target_reg) AS value
    FROM (SELECT model, car_type, fuel_type, user_uniq::VARCHAR AS user_uniq, target_reg FROM quickstart_cars)
    UNPIVOT (level FOR column_name IN (model, car_type, fuel_type, user_uniq))
),
-- include: boxes
SELECT * FROM boxes

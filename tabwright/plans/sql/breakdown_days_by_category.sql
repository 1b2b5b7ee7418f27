SELECT column_name, level, count(*) AS car_count, avg(if(isnan(target_reg), NULL, target_reg)) AS target_mean
FROM car_train UNPIVOT (level FOR column_name IN (model, car_type, fuel_type, target_class))
GROUP BY ALL

regression_cars AS (
    SELECT * REPLACE (
               if(isnan(car_rating), NULL, car_rating) AS car_rating,
               if(isnan(rating_min), NULL, rating_min) AS rating_min,
               if(isnan(mileage), NULL, mileage) AS mileage,
               if(isnan(idle_share), NULL, idle_share) AS idle_share,
               if(isnan(city_share), NULL, city_share) AS city_share,
               if(isnan(night_share), NULL, night_share) AS night_share,
               if(isnan(tread_depth), NULL, tread_depth) AS tread_depth,
               if(isnan(target_reg), NULL, target_reg) AS target_reg
           ),
           CASE WHEN if(isnan(target_reg), NULL, target_reg) IS NULL THEN 'test' ELSE 'train' END AS source
    FROM quickstart_cars
)

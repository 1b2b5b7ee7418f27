fold_errors AS (
    SELECT model_name, tuning, fold, count(*) AS car_count, sqrt(avg((actual - score) ^ 2)) AS rmse
    FROM logged
    WHERE task = 'regression' AND fold IS NOT NULL AND actual IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
)

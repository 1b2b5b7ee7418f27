logged AS (
    SELECT DISTINCT ON (car_id, model_name, tuning)
           * REPLACE (if(isnan(actual), NULL, actual) AS actual, if(isnan(score), NULL, score) AS score)
    FROM prediction_log
)

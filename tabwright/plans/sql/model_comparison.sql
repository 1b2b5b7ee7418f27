WITH
-- include: logged, fold_errors
SELECT model_name, tuning, first(fold ORDER BY rmse, fold) AS best_fold, min(rmse) AS kfold_score,
       avg(rmse) AS mean_kfold_score, stddev_pop(rmse) AS std_score,
       row_number() OVER (ORDER BY min(rmse), model_name, tuning) = 1 AS is_best
FROM fold_errors
GROUP BY model_name, tuning

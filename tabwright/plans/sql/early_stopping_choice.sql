WITH
-- include: logged, scores_by_round
, curves AS (
    SELECT model_name, tuning, fold, round, sqrt(favg((actual - score) ^ 2)) AS rmse
    FROM scores_by_round
    WHERE task = 'regression' AND fold IS NOT NULL
    GROUP BY ALL
), so_far AS (
    SELECT *, min({'rmse': rmse, 'round': round}) OVER (curve ORDER BY round) AS best, max(round) OVER curve AS last
    FROM curves
    WINDOW curve AS (PARTITION BY model_name, tuning, fold)
)
SELECT model_name, tuning, fold, best.round AS best_round, best.rmse AS best_rmse, round AS stop_round
FROM so_far
WHERE round - best.round >= 20 OR round = last
QUALIFY round = min(round) OVER (PARTITION BY model_name, tuning, fold)

WITH
-- include: logged, scores_by_round
, curves AS (
    SELECT model_name, tuning, round,
           count(*) FILTER (score > 0 AND actual = 1) AS tp,
           count(*) FILTER (score <= 0 AND actual = 0) AS tn,
           4 * tp * tn / nullif(4 * tp * tn + (tp + tn) * (count(*) - tp - tn), 0) AS p4
    FROM scores_by_round
    WHERE task = 'binary' AND actual IN (0, 1)
    GROUP BY model_name, tuning, round
), so_far AS (
    SELECT *, min({'loss': -p4, 'round': round}) OVER (curve ORDER BY round) AS best, max(round) OVER curve AS last
    FROM curves
    WHERE p4 IS NOT NULL
    WINDOW curve AS (PARTITION BY model_name, tuning)
)
SELECT model_name, tuning, best.round AS best_round, -best.loss AS best_p4, round AS stop_round
FROM so_far
WHERE round - best.round >= 100 OR round = last
QUALIFY round = min(round) OVER (PARTITION BY model_name, tuning)

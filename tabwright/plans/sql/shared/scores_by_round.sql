scores_by_round AS (
    SELECT *
    FROM (
        SELECT model_name, tuning, task, fold, actual,
               generate_subscripts(round_scores, 1) - 1 AS round, unnest(round_scores) AS score
        FROM logged
    )
    WHERE actual IS NOT NULL AND NOT isnan(score)
)

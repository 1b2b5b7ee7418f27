-- include: wide_values
, survivors AS (
    SELECT column_name AS feature, min(value) AS lo, max(value) AS hi
    FROM wide_values
    GROUP BY column_name
    HAVING NOT coalesce(abs(avg(value)) < 0.09 - 1e-9 AND stddev_samp(value) < 1.09 - 1e-9, false)
), survivor_bins AS MATERIALIZED (
    SELECT row_id, feature, target,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(10 * (value - lo) / (hi - lo)), 9) END::BIGINT AS bin
    FROM wide_values JOIN survivors ON feature = column_name JOIN wide_features USING (row_id)
    WHERE value IS NOT NULL AND target IS NOT NULL
), survivor_tests AS (
    SELECT feature,
           (count(DISTINCT target) - 1) * (count(DISTINCT bin) - 1) AS dof,
           2 * sum(observed * ln(observed / expected)) AS g_statistic,
           CASE WHEN dof = 0 THEN 0 ELSE (cbrt(g_statistic / dof) - 1 + 2 / (9 * dof)) / sqrt(2 / (9 * dof)) END
               AS z_score
    FROM (
        SELECT feature, bin, target, count(*) AS observed,
               sum(observed) OVER (PARTITION BY feature, bin) * sum(observed) OVER (PARTITION BY feature, target)
               / sum(observed) OVER (PARTITION BY feature) AS expected
        FROM survivor_bins
        GROUP BY feature, bin, target
    )
    GROUP BY feature
), survivor_ranks AS (
    SELECT *, dof > 0 AND count(*) FILTER (dof > 0) OVER (ORDER BY rank DESC) <= 12 AS selected
    FROM (
        SELECT feature, coalesce(COLUMNS(['dof', 'g_statistic', 'z_score']), 0),
               row_number() OVER (ORDER BY round(coalesce(z_score, 0), 6), feature) AS rank
        FROM survivors LEFT JOIN survivor_tests USING (feature)
    )
)

WITH
-- include: mixed_bins, mixed_texts
, levels AS (
    SELECT row_id, column_name, bin::VARCHAR AS level FROM mixed_bins UNION ALL SELECT * FROM mixed_texts
), cells AS (
    SELECT t.column_name AS target, f.column_name AS feature, t.level AS target_level, f.level AS feature_level,
           count(*) AS observed
    FROM levels AS t JOIN levels AS f USING (row_id)
    WHERE t.column_name LIKE 'target%' AND f.column_name LIKE 'feature%'
    GROUP BY ALL
), tests AS (
    SELECT target, feature,
           (count(DISTINCT target_level) - 1) * (count(DISTINCT feature_level) - 1) AS dof,
           2 * sum(observed * ln(observed / expected)) AS g_statistic,
           CASE WHEN dof = 0 THEN 0 ELSE (cbrt(g_statistic / dof) - 1 + 2 / (9 * dof)) / sqrt(2 / (9 * dof)) END
               AS z_score
    FROM (
        SELECT *,
               sum(observed) OVER (PARTITION BY target, feature, target_level)
               * sum(observed) OVER (PARTITION BY target, feature, feature_level)
               / sum(observed) OVER (PARTITION BY target, feature) AS expected
        FROM cells
    )
    GROUP BY target, feature
)
SELECT target, feature, coalesce(COLUMNS(['dof', 'g_statistic', 'z_score']), 0),
       row_number() OVER (PARTITION BY target ORDER BY coalesce(z_score, 0), feature) AS rank
FROM (SELECT unnest(['target_reg', 'target_class']) AS target, 'feature_' || range AS feature FROM range(20))
LEFT JOIN tests USING (target, feature)

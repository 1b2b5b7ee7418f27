classified_signals AS (
    SELECT signal_id,
           stddev_samp(diff_1) AS diff_std,
           count(*) FILTER (abs(diff_1) < 0.05) AS diff_0,
           CASE WHEN diff_0 < 57 AND diff_std < 0.11 THEN 1 ELSE 0 END::BIGINT AS predicted_label,
           label
    FROM samples
    GROUP BY signal_id, label
)

WITH
-- include: samples
SELECT signal_id,
       avg(COLUMNS('(diff_.)')) AS '\1_mean',
       stddev_samp(COLUMNS('(diff_.)')) AS '\1_std',
       count(CASE WHEN abs(COLUMNS('(diff_.)')) < 0.05 THEN 1 END) AS '\1_flat',
       label
FROM samples
GROUP BY signal_id, label

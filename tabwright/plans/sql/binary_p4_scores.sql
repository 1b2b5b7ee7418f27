WITH
-- include: logged
SELECT model_name, tuning,
       count(*) FILTER (score > 0 AND actual = 1) AS tp,
       count(*) FILTER (score <= 0 AND actual = 0) AS tn,
       count(*) FILTER (score > 0 AND actual = 0) AS fp,
       count(*) FILTER (score <= 0 AND actual = 1) AS fn,
       (tp + tn) / count(*) AS accuracy,
       4 * tp * tn / nullif(4 * tp * tn + (tp + tn) * (fp + fn), 0) AS p4
FROM logged
WHERE task = 'binary' AND actual IN (0, 1) AND score IS NOT NULL
GROUP BY model_name, tuning

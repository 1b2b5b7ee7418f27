WITH
-- include: samples, classified_signals
SELECT count(*) AS signal_count,
       count(*) FILTER (predicted_label = 1 AND label = 1) AS tp,
       count(*) FILTER (predicted_label = 0 AND label = 0) AS tn,
       count(*) FILTER (predicted_label = 1 AND label = 0) AS fp,
       count(*) FILTER (predicted_label = 0 AND label = 1) AS fn,
       (tp + tn) / nullif(signal_count, 0) AS accuracy
FROM classified_signals
WHERE label IN (0, 1)

WITH
-- include: samples, classified_signals
, rules AS (
    SELECT count_limit, std_hundredths FROM range(1, 129) AS counts(count_limit), range(1, 101) AS stds(std_hundredths)
), verdicts AS (
    SELECT rules.*, label, coalesce(diff_0 < count_limit AND diff_std < std_hundredths / 100, false) AS is_one
    FROM rules LEFT JOIN classified_signals ON label IN (0, 1)
)
SELECT count_limit, std_hundredths,
       count(*) FILTER (is_one AND label = 1) AS tp,
       count(*) FILTER (NOT is_one AND label = 0) AS tn,
       count(*) FILTER (is_one AND label = 0) AS fp,
       count(*) FILTER (NOT is_one AND label = 1) AS fn,
       (tp + tn) / nullif(count(label), 0) AS accuracy,
       row_number() OVER (ORDER BY tp + tn DESC, count_limit, std_hundredths) = 1 AS is_best
FROM verdicts
GROUP BY count_limit, std_hundredths

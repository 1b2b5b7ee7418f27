WITH
-- include: points
SELECT inside, label, count(*) AS point_count FROM points GROUP BY ALL

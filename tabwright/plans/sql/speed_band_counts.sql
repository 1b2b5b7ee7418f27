WITH
-- include: rides
SELECT CASE WHEN speed_avg > 30 THEN 'more_30' ELSE 'no_more_30' END AS speed_band, count(*) AS ride_count
FROM rides
GROUP BY ALL

WITH
-- include: rides
SELECT row_number() OVER (ORDER BY round(avg(rating), 12), car_id) AS rank,
       car_id, avg(rating) AS mean_rating, count(*) AS rating_count
FROM rides
WHERE car_id IS NOT NULL AND rating IS NOT NULL
GROUP BY car_id
QUALIFY rank <= 5

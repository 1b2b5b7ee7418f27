WITH
-- include: rides, typed_rides
SELECT user_id,
       count(*) FILTER (car_type = 'economy') AS economy_count,
       count(*) FILTER (car_type = 'standart') AS standart_count,
       count(*) FILTER (car_type = 'business') AS business_count,
       count(*) FILTER (car_type = 'premium') AS premium_count
FROM typed_rides
WHERE user_id IS NOT NULL
GROUP BY user_id

ride_totals AS (
    SELECT car_id,
           avg(rating) AS mean_rating,
           min(rating) AS rating_min,
           coalesce(sum(distance), 0) AS distance_sum,
           max(speed_max) AS speed_max,
           CASE WHEN count(speed_max) = count(*) THEN quantile_cont(speed_max, 0.9) END AS speed_max_p90,
           CASE WHEN count(speed_avg) = count(*) THEN quantile_cont(speed_avg, 0.9) END AS speed_avg_p90,
           median(user_ride_quality) AS user_ride_quality_median,
           median(deviation_normal) AS deviation_normal_median,
           count(DISTINCT user_id) AS user_uniq
    FROM rides
    WHERE car_id IS NOT NULL
    GROUP BY car_id
)

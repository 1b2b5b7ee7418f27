WITH
-- include: rides, ride_totals
, recent AS (
    SELECT car_id,
           CASE WHEN count(deviation_normal) = count(*) THEN median(deviation_normal) END AS deviation_normal_last_30
    FROM (
        SELECT * FROM rides
        QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY ride_date NULLS LAST, ride_id)
                > count(*) OVER (PARTITION BY car_id) - 30
    )
    GROUP BY car_id
)
SELECT * EXCLUDE (user_uniq), user_uniq FROM ride_totals JOIN recent USING (car_id)

feed_fields AS (
    SELECT line_id, file_name,
           list_transform(
               string_split(line_text, ','),
               lambda field: nullif(nullif(regexp_replace(field, '^"(.*)"$', '\1'), ''), 'NaN')
           ) AS f
    FROM ride_lines
    WHERE line_no > 1
), feed_rides AS (
    SELECT line_id, file_name,
           try_cast(f[1] AS BIGINT) AS ride_id, try_cast(f[2] AS BIGINT) AS car_id,
           try_cast(f[3] AS BIGINT) AS user_id, try_cast(f[4] AS DATE) AS ride_date,
           try_cast(f[5] AS DOUBLE) AS rating, try_cast(f[6] AS DOUBLE) AS ride_duration,
           try_cast(f[7] AS DOUBLE) AS ride_cost, try_cast(f[8] AS DOUBLE) AS speed_avg,
           try_cast(f[9] AS DOUBLE) AS speed_max, try_cast(f[10] AS BIGINT) AS stop_times,
           try_cast(f[11] AS DOUBLE) AS distance, try_cast(f[12] AS DOUBLE) AS user_ride_quality,
           try_cast(f[13] AS DOUBLE) AS deviation_normal
    FROM feed_fields
    WHERE len(f) = 13 AND f[1] IS NOT NULL AND list_bool_and(list_transform(f, lambda field, i: CASE
        WHEN field IS NULL THEN true
        WHEN i IN (1, 2, 3, 10) THEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN i = 4 THEN regexp_full_match(field, '\d{4}-\d\d-\d\d') AND try_cast(field AS DATE) IS NOT NULL
        ELSE regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
    END))
)

points AS (
    SELECT point_id,
           if(isnan(distance), NULL, round_even(distance * 100, 0) / 100) AS radius,
           coalesce(radius < 2.25, false) AS inside,
           label
    FROM (SELECT *, sqrt(feature_1 * feature_1 + feature_2 * feature_2) AS distance FROM radial_points)
)

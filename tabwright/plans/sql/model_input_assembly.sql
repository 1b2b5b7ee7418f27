WITH
-- include: cars
, learned AS (
    SELECT coalesce(list_sort(list_distinct(list(model))), []) AS models,
           coalesce(list_sort(list_distinct(list(car_type))), []) AS car_types,
           coalesce(list_sort(list_distinct(list(fuel_type))), []) AS fuel_types,
           avg(COLUMNS('(car_rating|year_to_start|riders|lease_end_year)')) AS '\1_mean'
    FROM cars
    WHERE source = 'train'
)
SELECT source, car_id,
       coalesce(list_position(models, model) - 1, len(models)) AS model_code,
       coalesce(list_position(car_types, car_type) - 1, len(car_types)) AS car_type_code,
       coalesce(list_position(fuel_types, fuel_type) - 1, len(fuel_types)) AS fuel_type_code,
       coalesce(car_rating, car_rating_mean, 0) AS car_rating,
       coalesce(year_to_start, year_to_start_mean, 0) AS year_to_start,
       coalesce(riders, riders_mean, 0) AS riders,
       coalesce(lease_end_year, lease_end_year_mean, 0) AS lease_end_year,
       (COLUMNS('^(car_rating|year_to_start|riders|lease_end_year)$') IS NULL)::BIGINT AS '\1_missing'
FROM (SELECT *, unnest(training) FROM (SELECT *, (SELECT learned FROM learned) AS training FROM cars))

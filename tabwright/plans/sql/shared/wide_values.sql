wide_values AS (
    SELECT row_id, column_name, if(isnan(value), NULL, value) AS value
    FROM wide_features UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^feature_')))
)

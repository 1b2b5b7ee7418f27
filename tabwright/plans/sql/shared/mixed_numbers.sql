mixed_numbers AS (
    SELECT row_id, column_name, value
    FROM mixed_features
    UNPIVOT (value FOR column_name IN (COLUMNS('^(feature_(1|4|5|6|7|11|13|15|19)|target_reg)$')))
    WHERE NOT isnan(value)
)

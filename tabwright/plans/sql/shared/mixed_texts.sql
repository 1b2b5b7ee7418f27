mixed_texts AS (
    SELECT row_id, column_name, value
    FROM mixed_features
    UNPIVOT (value FOR column_name IN (COLUMNS('^(feature_(0|2|3|8|9|10|12|14|16|17|18)|target_class)$')))
)

samples AS (
    SELECT signal_id, position, value,
           value - lag(value, 1) OVER series AS diff_1,
           value - lag(value, 2) OVER series AS diff_2,
           value - lag(value, 4) OVER series AS diff_4,
           value - lag(value, 8) OVER series AS diff_8,
           label
    FROM (
        SELECT signal_id, label, name[2:]::BIGINT AS position, if(isnan(reading), NULL, reading) AS value
        FROM signals UNPIVOT INCLUDE NULLS (reading FOR name IN (COLUMNS('^p[0-9]+$')))
    )
    WINDOW series AS (PARTITION BY signal_id ORDER BY position)
)

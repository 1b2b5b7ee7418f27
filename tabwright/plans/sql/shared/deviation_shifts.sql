deviation_shifts AS (
    SELECT car_id,
           CASE WHEN max(step) >= 5 THEN max(step) ELSE 0 END AS deviation_normal_max_shift,
           coalesce(first(day_number ORDER BY step DESC, day_number) FILTER (step IS NOT NULL), -1)
               AS deviation_normal_day_max_shift
    FROM deviation_steps
    GROUP BY car_id
)

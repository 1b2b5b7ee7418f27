SELECT car_id, fix_date,
       CASE WHEN regexp_full_match(fix_date, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?')
            THEN try_strptime(fix_date, '%Y-%m-%d %H:%M') END AS fixed_at
FROM fix_info

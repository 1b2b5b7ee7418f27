SELECT car_id, nullif(fix_date, '') AS fix_date, nullif(work_type, '') AS work_type,
       if(isnan(work_hours), NULL, work_hours) AS work_hours, nullif(remark, '') AS remark
FROM fix_info

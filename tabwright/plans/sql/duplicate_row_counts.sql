WITH
-- include: rides
, repairs AS (
    SELECT * REPLACE (if(isnan(work_hours), NULL, work_hours) AS work_hours) FROM fix_info
), recordings AS (
    SELECT if(isnan(COLUMNS('^p[0-9]+$')), NULL, COLUMNS('^p[0-9]+$')) FROM signals
)
SELECT 'rides_info' AS table_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rides)) AS duplicate_count
FROM rides
UNION ALL
SELECT 'fix_info', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM repairs)) FROM repairs
UNION ALL
SELECT 'signals', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM recordings)) FROM recordings

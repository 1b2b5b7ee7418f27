WITH
-- include: logged
, errors AS (
    SELECT car_id, model_name || ':' || tuning AS run, score - actual AS error
    FROM logged
    WHERE task = 'regression' AND fold IS NOT NULL AND error IS NOT NULL
), runs AS (
    SELECT DISTINCT run FROM errors
), blends AS (
    SELECT [run] AS members FROM runs
    UNION ALL SELECT [a.run, b.run] FROM runs AS a, runs AS b WHERE a.run < b.run
    UNION ALL SELECT [a.run, b.run, c.run] FROM runs AS a, runs AS b, runs AS c WHERE a.run < b.run AND b.run < c.run
), counted AS (
    SELECT * FROM errors QUALIFY count(*) OVER (PARTITION BY car_id) = (SELECT count(*) FROM runs)
), by_car AS (
    SELECT members, car_id, avg(error) AS error
    FROM blends LEFT JOIN counted ON list_contains(members, run)
    GROUP BY ALL
)
SELECT members[1] AS run_1, coalesce(members[2], '') AS run_2, coalesce(members[3], '') AS run_3,
       count(car_id) AS car_count, sqrt(avg(error * error)) AS rmse,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 9), len(members), members) = 1 AS is_best
FROM by_car
GROUP BY members

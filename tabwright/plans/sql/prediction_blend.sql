WITH
-- include: logged
, test_scores AS (SELECT * FROM logged WHERE task = 'regression' AND fold IS NULL)
SELECT car_id, (selected.score + tuned.score) / 2 AS target_reg
FROM (FROM test_scores WHERE model_name = 'even_trees_selected' AND NOT tuning) AS selected
FULL JOIN (FROM test_scores WHERE model_name = 'dropout_trees' AND tuning) AS tuned USING (car_id)

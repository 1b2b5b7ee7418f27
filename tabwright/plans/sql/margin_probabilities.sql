WITH
-- include: logged
SELECT model_name, tuning, car_id,
       CASE WHEN 1 / (1 + exp(-score)) < 1e-300 THEN 0 ELSE 1 / (1 + exp(-score)) END AS probability,
       (score > 0)::BIGINT AS predicted
FROM logged
WHERE task = 'binary'

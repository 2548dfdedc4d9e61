SELECT run_id, model_name, predicted AS device_name, count(DISTINCT sample_idx) AS count,
       (row_number() OVER (PARTITION BY run_id, model_name ORDER BY count DESC, predicted))::INT AS count_position
FROM model_outputs
GROUP BY run_id, model_name, predicted

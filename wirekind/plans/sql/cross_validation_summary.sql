-- uses: holdout_scores
WITH scores AS (
    SELECT run_id, unnest(['macro_f1', 'weighted_f1', 'accuracy']) AS metric,
           unnest([macro_f1, weighted_f1, accuracy]) AS score
    FROM holdout_scores WHERE phase = 'cv'
)
SELECT run_id, metric, count(*)::INT AS folds, avg(score) AS mean_score,
       if(stddev_pop(score) < 1e-9, 0, stddev_pop(score)) AS std_score
FROM scores
GROUP BY run_id, metric

WITH settings AS (
    SELECT run_id, attempt, params, try_cast(params AS JSON) AS members, count(*)::INT AS folds,
           if(count(*) FILTER (isfinite(score)) = count(*), list(score), NULL) AS scores
    FROM (SELECT DISTINCT * FROM search_trials)
    GROUP BY run_id, attempt, params
)
SELECT run_id, attempt, params,
       try_cast(members ->> 'n_estimators' AS INT) AS param_n_estimators,
       try_cast(members ->> 'max_depth' AS INT) AS param_max_depth,
       members ->> 'max_features' AS param_max_features,
       try_cast(members ->> 'min_samples_leaf' AS INT) AS param_min_samples_leaf,
       try_cast(members ->> 'min_samples_split' AS INT) AS param_min_samples_split,
       try_cast(members ->> 'max_samples' AS DOUBLE) AS param_max_samples,
       members ->> 'criterion' AS param_criterion,
       try_cast(members ->> 'svc__C' AS DOUBLE) AS param_svc__c,
       try_cast(members ->> 'svc__gamma' AS DOUBLE) AS param_svc__gamma,
       folds, list_avg(scores) AS mean_test_score,
       if(list_stddev_pop(scores) < 1e-9, 0, list_stddev_pop(scores)) AS std_test_score,
       (rank() OVER (PARTITION BY run_id, attempt ORDER BY round(list_avg(scores), 9) DESC NULLS LAST))::INT
           AS rank_test_score
FROM settings

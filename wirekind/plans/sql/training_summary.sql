-- uses: evaluation_metrics, best_attempt, current_entries
WITH parents AS (
    SELECT run_id, max(text_value) FILTER (kind = 'tag' AND entry_name = 'model_name') AS model_name,
           max(try_cast(text_value AS DOUBLE)) FILTER (kind = 'param' AND entry_name = 'f1_threshold_val') AS logged
    FROM current_entries WHERE attempt = 0 GROUP BY run_id
), attempts AS (
    SELECT run_id, attempt AS best_attempt, map(list(entry_name), list(text_value)) AS params
    FROM current_entries WHERE kind = 'param' GROUP BY ALL
)
SELECT run_id, model_name, macro_f1 AS test_f1_macro, if(isfinite(logged), logged, 0.8) AS threshold,
       round(macro_f1, 9) >= threshold AS passed_threshold, b.best_attempt,
       params['n_estimators'] AS param_n_estimators, params['max_depth'] AS param_max_depth,
       params['max_features'] AS param_max_features, params['min_samples_leaf'] AS param_min_samples_leaf,
       params['min_samples_split'] AS param_min_samples_split, params['max_samples'] AS param_max_samples,
       params['criterion'] AS param_criterion, params['svc__C'] AS param_svc__c,
       params['svc__gamma'] AS param_svc__gamma
FROM evaluation_metrics
LEFT JOIN parents USING (run_id)
LEFT JOIN best_attempt b USING (run_id)
LEFT JOIN attempts USING (run_id, best_attempt)

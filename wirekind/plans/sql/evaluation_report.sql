-- uses: evaluation_metrics, best_attempt, cross_validation_summary, current_entries
WITH figures(run_id, section, item, measure, number_value, text_value) AS (
    SELECT run_id, 'params', entry_name, 'value', NULL::DOUBLE, text_value
    FROM current_entries JOIN best_attempt b USING (run_id)
    WHERE attempt = b.best_attempt AND kind = 'param' AND entry_name <> 'random_state'
    UNION ALL
    SELECT run_id, 'cv', metric, unnest(['mean', 'std']), unnest([mean_score, std_score]), NULL
    FROM cross_validation_summary
    UNION ALL
    SELECT run_id, 'test', unnest(['accuracy', 'macro_f1', 'weighted_f1', 'min_f1', 'min_recall']), 'value',
           unnest([accuracy, macro_f1, weighted_f1, min_f1, min_recall]), NULL
    FROM evaluation_metrics
    UNION ALL
    SELECT run_id, 'class', class_name, unnest(['precision', 'recall', 'f1', 'support']),
           unnest([precision_score, recall_score, f1_score, support]), NULL
    FROM holdout_class_scores WHERE phase = 'test'
)
SELECT * FROM figures SEMI JOIN evaluation_metrics USING (run_id)

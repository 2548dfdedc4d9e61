-- uses: holdout_scores
SELECT run_id, n AS n_test, accuracy, macro_precision, macro_recall, macro_f1, weighted_f1, min_f1, min_recall
FROM holdout_scores
WHERE phase = 'test'

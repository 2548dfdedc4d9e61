-- The summary of each evaluation of each run.
-- uses: holdout_class_scores
SELECT run_id, phase, round_no, sum(support)::BIGINT AS n, sum(correct) / n AS accuracy,
       avg(precision_score) AS macro_precision, avg(recall_score) AS macro_recall, avg(f1_score) AS macro_f1,
       sum(precision_score * support) / n AS weighted_precision, sum(recall_score * support) / n AS weighted_recall,
       sum(f1_score * support) / n AS weighted_f1, min(f1_score) AS min_f1, min(recall_score) AS min_recall
FROM holdout_class_scores
GROUP BY run_id, phase, round_no

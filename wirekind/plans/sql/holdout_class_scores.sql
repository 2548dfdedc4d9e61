-- The scores of each class in each evaluation of each run.
WITH pairs AS (
    SELECT DISTINCT * FROM holdout_pairs
), classes AS (
    SELECT DISTINCT run_id, phase, round_no, unnest([label, predicted]) AS class_name FROM pairs
)
SELECT run_id, phase, round_no, class_name,
       count(*) FILTER (label = class_name) AS support,
       count(*) FILTER (label = class_name AND predicted = class_name) AS correct,
       if(correct = 0, 0, correct / count(*) FILTER (predicted = class_name)) AS precision_score,
       if(correct = 0, 0, correct / support) AS recall_score,
       if(correct = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score
FROM classes JOIN pairs USING (run_id, phase, round_no)
GROUP BY run_id, phase, round_no, class_name

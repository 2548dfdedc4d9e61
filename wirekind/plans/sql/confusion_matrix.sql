SELECT run_id, label, predicted, count(DISTINCT (round_no, sample_idx)) AS pairs,
       pairs / sum(pairs) OVER (PARTITION BY run_id, label) AS share_of_label
FROM holdout_pairs
WHERE phase = 'test'
GROUP BY run_id, label, predicted

-- uses: holdout_scores
WITH averaged AS (
    SELECT run_id, round_no AS attempt, unnest(['macro', 'weighted', 'micro']) AS average,
           unnest([macro_f1, weighted_f1, accuracy]) AS f1
    FROM holdout_scores WHERE phase = 'val'
)
SELECT *, round(f1, 9) >= 0.8 AS passed FROM averaged

-- uses: output_confidences
WITH pairs AS (
    SELECT run_id, sample_idx, generate_subscripts(classes, 1) AS place, unnest(classes) AS label,
           unnest(probabilities) AS prob
    FROM output_confidences WHERE confidence IS NOT NULL
)
SELECT run_id, sample_idx,
       (row_number() OVER (PARTITION BY run_id, sample_idx ORDER BY prob DESC, place DESC))::INT AS class_rank,
       label, prob
FROM pairs
QUALIFY class_rank <= 3

-- uses: output_confidences
SELECT run_id, model_name, avg(confidence) AS avg_confidence, count(*) AS rows_scored,
       count(DISTINCT predicted) AS counts_rows
FROM output_confidences
GROUP BY run_id, model_name

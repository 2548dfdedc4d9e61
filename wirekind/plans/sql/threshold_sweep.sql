-- uses: output_confidences, device_dimension
WITH tried AS (
    SELECT model_name, confidence, predicted = label AS is_right, unnest(range(0, 100, 10))::INT AS threshold_percent
    FROM output_confidences JOIN canonical_macs ON spelling = eth_src JOIN device_dimension USING (mac)
    WHERE confidence IS NOT NULL
)
SELECT model_name, threshold_percent, count(*) AS packets,
       count(*) FILTER (confidence >= threshold_percent / 100) AS accepted,
       count(*) FILTER (confidence >= threshold_percent / 100 AND is_right) AS correct,
       accepted / packets AS coverage, correct / nullif(accepted, 0) AS accuracy
FROM tried
GROUP BY model_name, threshold_percent

-- uses: score_packets, label_packets
WITH scored AS (
    SELECT model_version, label, p.prediction, p.confidence, p.prediction <> s.prediction AS differs
    FROM forest_predictions p
    JOIN label_packets USING (source_file, frame_number)
    LEFT JOIN score_packets s USING (source_file, frame_number)
), class_f1 AS (
    -- Each packet counts once for its true and once for its predicted class, so this mean is the F1.
    SELECT model_version, avg(hit::INT) AS f1
    FROM (SELECT model_version, unnest([label, prediction]) AS class_name, label = prediction AS hit FROM scored)
    GROUP BY model_version, class_name
)
SELECT model_version, count(*) AS packets, avg((label = prediction)::INT) AS accuracy, macro_f1,
       avg(confidence) AS avg_confidence, round(macro_f1, 9) >= 0.8 AS passed, sum(differs::INT)::BIGINT AS changed
FROM scored JOIN (SELECT model_version, avg(f1) AS macro_f1 FROM class_f1 GROUP BY ALL) USING (model_version)
GROUP BY model_version, macro_f1

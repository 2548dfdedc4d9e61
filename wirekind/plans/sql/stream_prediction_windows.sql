-- uses: output_confidences
SELECT model_name, to_timestamp(floor(floor(frame_time_epoch) / 3600) * 3600) AS window_start,
       predicted AS device_name, count(*) AS packets, avg(confidence) AS avg_confidence,
       count(*) FILTER (confidence < 0.5) AS unsure_packets
FROM output_confidences
WHERE frame_time_epoch IS NOT NULL
GROUP BY ALL

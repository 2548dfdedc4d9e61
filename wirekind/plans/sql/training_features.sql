-- uses: scoring_features, label_packets
SELECT * EXCLUDE (frame_time_epoch, eth_src, ip_src)
       REPLACE (coalesce(frame_time_epoch - lag(frame_time_epoch) OVER (PARTITION BY source_file ORDER BY frame_number),
                         0)::DOUBLE AS frame_time_delta_displayed)
FROM scoring_features
JOIN (SELECT source_file, frame_number, label FROM label_packets) USING (source_file, frame_number)

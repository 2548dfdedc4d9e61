-- uses: forest_predictions
SELECT source_file, frame_number, 'forest_main' AS model_name, sample_idx, prediction,
       frame_time_epoch, eth_src, ip_src, confidence
FROM forest_predictions
WHERE model_version = '9'

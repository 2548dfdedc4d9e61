-- uses: output_confidences
SELECT run_id, sample_idx, model_name, if(confidence < 0.5, 'unknown', predicted) AS prediction,
       frame_time_epoch, eth_src, ip_src, confidence, coalesce(confidence < 0.5, false) AS rejected
FROM output_confidences

-- uses: inference_metrics, current_entries
SELECT m.run_id, model_name, strftime(make_timestamp(epoch_us(e.logged_at)), '%Y-%m-%d %H:%M:%S') AS ts,
       avg_confidence, rows_scored, t.metric_value AS inference_time_sec
FROM inference_metrics m
LEFT JOIN current_entries e ON e.run_id = m.run_id AND e.attempt = 0 AND e.kind = 'end' AND e.entry_name = 'status'
LEFT JOIN current_entries t
       ON t.run_id = m.run_id AND t.attempt = 0 AND t.kind = 'metric' AND t.entry_name = 'inference_time_sec'

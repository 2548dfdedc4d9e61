-- uses: current_entries
WITH starts AS (
    SELECT run_id, attempt, text_value AS experiment FROM current_entries
    WHERE kind = 'start' AND entry_name = 'experiment'
), ends AS (
    SELECT run_id, attempt, text_value AS outcome FROM current_entries WHERE kind = 'end' AND entry_name = 'status'
)
SELECT run_id, attempt, kind, entry_name, experiment, coalesce(outcome, 'RUNNING') AS status,
       text_value, metric_value, logged_at, times_logged
FROM current_entries LEFT JOIN starts USING (run_id, attempt) LEFT JOIN ends USING (run_id, attempt)
WHERE kind IN ('param', 'metric', 'tag')

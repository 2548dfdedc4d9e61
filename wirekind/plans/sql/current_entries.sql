-- The current event of each entry of the run log.
SELECT *, count(*) OVER entry AS times_logged
FROM run_events
WINDOW entry AS (PARTITION BY run_id, attempt, kind, entry_name)
QUALIFY row_number() OVER (entry ORDER BY coalesce(metric_step, 0) DESC, logged_at DESC, event_id DESC) = 1

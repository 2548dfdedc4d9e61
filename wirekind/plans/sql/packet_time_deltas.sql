WITH all_frames AS (
    SELECT *, frame_time_epoch - lag(frame_time_epoch) OVER (PARTITION BY source_file ORDER BY frame_number) AS gap
    FROM (SELECT DISTINCT source_file, frame_number, frame_time_epoch, ip_src FROM frames)
)
SELECT source_file, frame_number, coalesce(gap, 0)::DOUBLE AS frame_time_delta,
       coalesce(frame_time_epoch - lag(frame_time_epoch) OVER in_file, 0)::DOUBLE AS frame_time_delta_displayed
FROM all_frames
WHERE ip_src IS NOT NULL
WINDOW in_file AS (PARTITION BY source_file ORDER BY frame_number)

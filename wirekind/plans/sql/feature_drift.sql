-- uses: scoring_features, label_packets
WITH packets AS (
    SELECT l.label, s.frame_time_epoch < epoch(TIMESTAMP '2026-03-16')::BIGINT AS is_before,
           s.* EXCLUDE (source_file, frame_number, frame_time_epoch, eth_src, ip_src)
    FROM scoring_features s JOIN label_packets l USING (source_file, frame_number)
), measured AS (
    UNPIVOT packets ON COLUMNS(* EXCLUDE (label, is_before))::DOUBLE INTO NAME feature VALUE x
), shares AS (
    SELECT *, sum(is_before::INT) OVER up_to / nullif(sum(is_before::INT) OVER whole, 0)
            - sum((NOT is_before)::INT) OVER up_to / nullif(sum((NOT is_before)::INT) OVER whole, 0) AS gap
    FROM measured
    WINDOW whole AS (PARTITION BY label, feature), up_to AS (PARTITION BY label, feature ORDER BY x)
)
SELECT label, feature, count(*) FILTER (is_before) AS packets_before, count(*) FILTER (NOT is_before) AS packets_after,
       avg(x) FILTER (is_before) AS mean_before, avg(x) FILTER (NOT is_before) AS mean_after, max(abs(gap)) AS distance
FROM shares
GROUP BY label, feature

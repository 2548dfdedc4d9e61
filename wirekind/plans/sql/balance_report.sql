-- uses: class_distribution
WITH capped AS (
    SELECT 'value' AS method, label, packets, least(packets, 2 * min_packets) AS kept FROM class_distribution
    UNION ALL
    SELECT 'all', label, packets, min_packets FROM class_distribution
)
SELECT method, coalesce(capped.label, '') AS label, sum(packets)::BIGINT AS rows_before,
       sum(kept)::BIGINT AS rows_after, rows_before - rows_after AS rows_removed,
       100 * rows_removed / rows_before AS percent_removed
FROM capped
GROUP BY method, ROLLUP (capped.label)

-- uses: feature_vectors
WITH cells AS (
    SELECT source_file, frame_number, label, generate_subscripts(features, 1) AS place, unnest(features) AS x
    FROM feature_vectors
), moments AS (
    SELECT place, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), NULL) AS deviation FROM cells GROUP BY place
)
SELECT source_file, frame_number, list(coalesce((x - mean) / deviation, 0) ORDER BY place) AS scaled, label
FROM cells JOIN moments USING (place)
GROUP BY source_file, frame_number, label

-- uses: training_features
WITH differences AS (
    SELECT label, abs(t.frame_time_delta_displayed - s.frame_time_delta_displayed) AS difference
    FROM training_features t JOIN scoring_features s USING (source_file, frame_number)
)
SELECT label, count(*) AS packets, count(*) FILTER (difference > 5e-10) AS differing,
       avg(difference) AS mean_abs_difference, max(difference) AS max_abs_difference
FROM differences
GROUP BY label

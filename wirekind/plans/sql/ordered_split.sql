-- uses: label_packets
WITH placed AS (
    SELECT source_file, frame_number, label, row_number() OVER (ORDER BY source_file, frame_number) - 1 AS row_position,
           count(*) OVER () AS n, (3 * n + 9) // 10 AS held
    FROM label_packets
)
SELECT source_file, frame_number, label, row_position,
       CASE WHEN row_position < n - held THEN 'train' WHEN row_position < n - (held + 1) // 2 THEN 'test'
            ELSE 'val' END AS split
FROM placed

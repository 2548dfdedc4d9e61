-- uses: label_packets
SELECT source_file, frame_number, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM label_packets

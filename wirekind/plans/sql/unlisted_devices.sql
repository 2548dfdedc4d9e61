-- uses: packet_senders
SELECT mac, count(*) AS packets, sum(frame_len)::BIGINT AS total_bytes,
       count(DISTINCT source_file) AS captures, count(DISTINCT ip_src) AS source_addresses,
       min(frame_time_epoch) AS first_seen, max(frame_time_epoch) AS last_seen
FROM packet_senders
WHERE label IS NULL
GROUP BY mac

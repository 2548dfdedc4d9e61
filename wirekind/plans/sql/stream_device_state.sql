-- uses: packet_senders
SELECT mac, label, count(*) AS packets, sum(frame_len)::BIGINT AS total_bytes,
       min(frame_time_epoch) AS first_seen, max(frame_time_epoch) AS last_seen,
       last(ip_src ORDER BY frame_time_epoch, source_file, frame_number) AS last_ip
FROM packet_senders
GROUP BY mac, label

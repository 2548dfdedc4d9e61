-- uses: flow_packets
WITH totals AS (
    SELECT source_file, first_frame, (max(frame_time_epoch) - min(frame_time_epoch))::DOUBLE AS flow_duration,
           count(*) FILTER (is_forward) AS fwd_packets, count(*) FILTER (NOT is_forward) AS bwd_packets,
           sum(frame_len * is_forward::INT)::BIGINT AS fwd_bytes, sum(frame_len)::BIGINT - fwd_bytes AS bwd_bytes,
           if(flow_duration = 0, 0, fwd_bytes / flow_duration) AS fwd_byte_rate,
           if(flow_duration = 0, 0, bwd_bytes / flow_duration) AS bwd_byte_rate,
           coalesce(min(ip_len - if(ip_proto = 6, tcp_len, udp_length - 8)) FILTER (is_forward), 0) AS fwd_min_header
    FROM flow_packets GROUP BY source_file, first_frame
)
SELECT source_file, first_frame, eth_src AS src_mac, ip_src AS src_ip, ip_dst AS dst_ip, src_port, dst_port, ip_proto,
       frame_time_epoch AS start_epoch, totals.* EXCLUDE (source_file, first_frame)
FROM flow_packets JOIN totals USING (source_file, first_frame)
WHERE frame_number = first_frame

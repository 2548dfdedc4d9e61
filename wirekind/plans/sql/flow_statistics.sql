-- uses: packet_flows, encode_packets, flow_classes
WITH classes AS (
    SELECT source_file, first_frame, label
    FROM packet_flows LEFT JOIN canonical_macs ON spelling = src_mac LEFT JOIN flow_classes USING (mac)
)
SELECT source_file, first_frame, label, count(*) AS packets,
       min(frame_len) AS len_min, max(frame_len) AS len_max,
       avg(frame_len) AS len_mean, stddev_pop(frame_len) AS len_std,
       coalesce(avg(gap), 0) AS gap_mean, coalesce(stddev_pop(gap), 0) AS gap_std, coalesce(max(gap), 0) AS gap_max,
       count(*) FILTER (is_tcp + tcp_syn = 2) AS syn_packets, count(*) FILTER (is_tcp + tcp_fin = 2) AS fin_packets,
       count(*) FILTER (is_tcp + tcp_rst = 2) AS rst_packets
FROM flow_packets JOIN encode_packets USING (source_file, frame_number) JOIN classes USING (source_file, first_frame)
GROUP BY source_file, first_frame, label

-- uses: protocol_indicators
WITH filled AS (
    SELECT coalesce(COLUMNS(*), '-1') FROM packet_csv_scan
    WHERE export_file NOT IN (SELECT export_file FROM export_cells WHERE line_no = 1 AND cell = 'label')
)
SELECT export_file, line_no, frame_time_epoch, eth_src, ip_src,
       frame_len, frame_time_delta, frame_time_delta_displayed, ip_len, ip_ttl, ip_flags_df, ip_dsfield_dscp,
       tcp_srcport, tcp_dstport, tcp_len, tcp_hdr_len, tcp_window_size_value, udp_srcport, udp_dstport, udp_length,
       i.* EXCLUDE (number, flags, stack)
FROM filled JOIN protocol_indicators i ON number = ip_proto AND flags = tcp_flags AND stack = frame_protocols

-- uses: fill_missing, packet_time_deltas, protocol_indicators
SELECT source_file, frame_number, frame_time_epoch, eth_src, ip_src,
       frame_len, frame_time_delta, frame_time_delta_displayed, ip_len, ip_ttl, ip_flags_df, ip_dsfield_dscp,
       tcp_srcport, tcp_dstport, tcp_len, tcp_hdr_len, tcp_window_size_value, udp_srcport, udp_dstport, udp_length,
       i.* EXCLUDE (number, flags, stack)
FROM fill_missing
JOIN packet_time_deltas USING (source_file, frame_number)
JOIN protocol_indicators i ON number = ip_proto AND flags = tcp_flags AND stack = frame_protocols

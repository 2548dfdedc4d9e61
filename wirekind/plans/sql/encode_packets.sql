-- uses: protocol_indicators
SELECT DISTINCT source_file, frame_number, i.* EXCLUDE (number, flags, stack)
FROM frames JOIN protocol_indicators i
  ON number = coalesce(ip_proto, -1) AND flags = coalesce(tcp_flags, '') AND stack = coalesce(frame_protocols, '-1')

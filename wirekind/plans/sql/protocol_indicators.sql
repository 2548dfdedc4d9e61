-- The 13 indicators of every combination of protocol number, flags and stack that occurs, filled or not.
-- uses: packet_csv_scan
WITH seen AS (
    SELECT ip_proto, tcp_flags, frame_protocols FROM frames
    UNION SELECT ip_proto, tcp_flags, frame_protocols FROM packet_csv_scan
), parsed AS (
    SELECT DISTINCT coalesce(ip_proto, -1) AS number, flags, coalesce(frame_protocols, '-1') AS stack,
           string_split(lower(stack), ':') AS tokens,
           lower(regexp_replace(flags, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS digits,
           coalesce(if(regexp_full_match(digits, '0x[0-9a-f]+|[+-]?[0-9]+'), try_cast(digits AS BIGINT), 0), 0) AS bits
    FROM seen, unnest([coalesce(tcp_flags, ''), coalesce(tcp_flags, '-1')]) AS spelled(flags)
)
SELECT number, flags, stack,
       ('icmp' IN tokens)::TINYINT AS is_icmp, (number = 2)::TINYINT AS is_igmp,
       (number = 6)::TINYINT AS is_tcp, (number = 17)::TINYINT AS is_udp,
       sign(bits & 1) AS tcp_fin, sign(bits & 2) AS tcp_syn, sign(bits & 4) AS tcp_rst,
       sign(bits & 8) AS tcp_psh, sign(bits & 16) AS tcp_ack, sign(bits & 32) AS tcp_urg,
       ('ssdp' IN tokens)::TINYINT AS is_ssdp, ('tls' IN tokens OR 'ssl' IN tokens)::TINYINT AS is_tls,
       ('dns' IN tokens)::TINYINT AS is_dns
FROM parsed

-- uses: packet_senders, encode_packets
SELECT label, count(*) AS packets, count(DISTINCT mac) AS devices, sum(frame_len)::BIGINT AS total_bytes,
       sum(is_tcp)::BIGINT AS tcp_packets, sum(is_udp)::BIGINT AS udp_packets, sum(is_dns)::BIGINT AS dns_packets,
       sum(is_tls)::BIGINT AS tls_packets, sum(is_ssdp)::BIGINT AS ssdp_packets,
       count(*) FILTER (is_tcp = 1 AND tcp_syn = 1) AS syn_packets
FROM packet_senders JOIN encode_packets USING (source_file, frame_number)
WHERE label IS NOT NULL
GROUP BY label

-- The counts that approx_device_peers estimates.
-- uses: packet_senders
SELECT mac, count(*) AS packets, count(DISTINCT ip_dst) AS peers,
       count(DISTINCT ip_dst || '/' || ip_proto || '/'
                      || CASE ip_proto WHEN 6 THEN tcp_dstport WHEN 17 THEN udp_dstport END) AS services
FROM packet_senders
GROUP BY mac

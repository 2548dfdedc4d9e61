-- Each IPv4 packet from a valid MAC, with that MAC and its class, if any.
-- uses: store_ipv4_packets, device_dimension
SELECT p.*, mac, label
FROM store_ipv4_packets p
JOIN canonical_macs ON spelling = eth_src
LEFT JOIN device_dimension USING (mac)

-- uses: store_ipv4_packets
SELECT coalesce(COLUMNS(*), '-1') FROM store_ipv4_packets

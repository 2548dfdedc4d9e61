-- uses: packet_senders
SELECT * EXCLUDE (mac, eth_src, ip_src, ip_dst) FROM packet_senders WHERE label IS NOT NULL

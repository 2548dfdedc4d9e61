-- uses: packet_senders
SELECT * EXCLUDE (mac, label) FROM packet_senders WHERE label IS NOT NULL

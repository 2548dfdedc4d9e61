-- uses: label_packets
SELECT * FROM label_packets

-- uses: store_ipv4_packets
SELECT column_name, packets - present AS null_count, packets
FROM (SELECT count(*) AS packets, count(COLUMNS(*)) FROM store_ipv4_packets)
UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (packets))))
WHERE present < packets

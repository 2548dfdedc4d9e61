-- uses: label_packets
SELECT label, count(*) AS packets, min(count(*)) OVER () AS min_packets, max(count(*)) OVER () AS max_packets,
       (row_number() OVER (ORDER BY count(*), label))::INT AS size_position
FROM label_packets
GROUP BY label

-- uses: score_packets, device_dimension
SELECT mac, (sum(count(*)) OVER (PARTITION BY mac))::BIGINT AS packets, prediction AS voted_class,
       count(*) / packets AS vote_share, label AS inventory_label,
       CASE WHEN label = prediction THEN 'agrees' WHEN label <> prediction THEN 'differs' ELSE 'unlisted' END AS verdict
FROM score_packets JOIN canonical_macs ON spelling = eth_src LEFT JOIN device_dimension USING (mac)
GROUP BY mac, label, prediction
QUALIFY row_number() OVER (PARTITION BY mac ORDER BY count(*) DESC, prediction) = 1

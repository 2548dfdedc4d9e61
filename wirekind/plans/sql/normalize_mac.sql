-- uses: canonical_macs
SELECT row_no, mac, upper(mac) AS mac_upper
FROM device_inventory LEFT JOIN canonical_macs ON spelling = mac_address

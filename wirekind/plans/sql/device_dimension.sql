-- uses: canonical_macs
SELECT mac, device_class AS label, row_no
FROM device_inventory JOIN canonical_macs ON spelling = mac_address
WHERE device_class <> ''
QUALIFY row_no = max(row_no) OVER (PARTITION BY mac)

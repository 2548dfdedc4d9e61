-- The class of each MAC whose last inventory row has one.
-- uses: canonical_macs
SELECT mac, device_class AS label
FROM device_inventory JOIN canonical_macs ON spelling = mac_address
QUALIFY row_no = max(row_no) OVER (PARTITION BY mac) AND device_class <> ''

-- Every spelling of a valid MAC address in the tables, with its canonical form.
WITH spellings AS (
    SELECT mac_address AS spelling FROM device_inventory
    UNION SELECT eth_src FROM frames
    UNION SELECT eth_src FROM model_outputs
    UNION SELECT src_mac FROM flow_records
    UNION SELECT unnest(cells) FROM inventory_sheets
), compact AS (
    SELECT spelling, regexp_replace(replace(lower(spelling), '-', ':'), '[\s\v\x{85}\p{Z}]', '', 'g') AS digits
    FROM spellings
)
SELECT spelling, array_to_string(regexp_extract_all(digits, '[0-9a-f]{2}'), ':') AS mac
FROM compact
WHERE regexp_full_match(digits, '[0-9a-f]{12}|[0-9a-f]{2}(:[0-9a-f]{2}){5}')

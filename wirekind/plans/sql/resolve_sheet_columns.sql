WITH headers AS (
    SELECT sheet_id, generate_subscripts(cells, 1)::INT AS place,
           lower(regexp_replace(unnest(cells), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS header
    FROM inventory_sheets WHERE sheet_row = 1
), ranked AS (
    SELECT sheet_id, place,
           list_position(['mac address', 'mac', 'adres mac', 'mac_address'], header) AS mac_rank,
           list_position(['klasa_urzadzenia', 'klasa urzadzenia', 'klasa', 'class', 'device_class',
                          'klasa_urządzenia'], header) AS class_rank
    FROM headers
)
SELECT sheet_id,
       first(place ORDER BY mac_rank, place DESC) FILTER (mac_rank > 0) AS mac_position,
       first(place ORDER BY class_rank, place DESC) FILTER (class_rank > 0) AS class_position,
       mac_position IS NOT NULL AND class_position IS NOT NULL AS accepted
FROM (SELECT DISTINCT sheet_id FROM inventory_sheets) LEFT JOIN ranked USING (sheet_id)
GROUP BY sheet_id

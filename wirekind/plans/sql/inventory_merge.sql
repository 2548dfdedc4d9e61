-- uses: device_dimension, sheet_mappings
WITH winners AS (
    SELECT * FROM sheet_mappings
    QUALIFY row_number() OVER (PARTITION BY mac ORDER BY uploaded_at DESC, sheet_id DESC) = 1
), merged AS (
    SELECT mac, d.label AS old_label, if(sheet_id IS NULL, d.label, w.label) AS new_label, sheet_id
    FROM device_dimension d FULL JOIN winners w USING (mac)
)
SELECT mac, old_label, new_label,
       CASE WHEN old_label = new_label THEN 'unchanged' WHEN old_label <> new_label THEN 'updated'
            WHEN old_label IS NULL THEN 'inserted' ELSE 'deleted' END AS action,
       sheet_id
FROM merged
WHERE coalesce(old_label, new_label) IS NOT NULL

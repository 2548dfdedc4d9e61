-- uses: canonical_macs, resolve_sheet_columns
SELECT sheet_id, mac, nullif(cells[class_position], '') AS label, sheet_row, uploaded_at
FROM inventory_sheets
JOIN resolve_sheet_columns USING (sheet_id)
JOIN canonical_macs ON spelling = cells[mac_position]
WHERE accepted AND sheet_row > 1
QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY sheet_id, mac)

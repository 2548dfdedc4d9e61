-- uses: packet_senders, inventory_merge
SELECT source_file, frame_number, old_label, new_label, action
FROM packet_senders JOIN inventory_merge USING (mac)
WHERE action <> 'unchanged'

-- uses: flow_senders
SELECT flow_file, count(*) AS total_rows, count(klasa_urzadzen) AS kept_rows, total_rows - kept_rows AS removed_rows,
       count(*) FILTER (src_mac IS NULL) AS invalid_mac_rows
FROM flow_senders
GROUP BY flow_file

-- Each flow record with its MAC in upper case and its class, if any.
-- uses: flow_classes
SELECT r.* REPLACE (upper(mac) AS src_mac), label AS klasa_urzadzen
FROM flow_records r LEFT JOIN canonical_macs ON spelling = src_mac LEFT JOIN flow_classes USING (mac)

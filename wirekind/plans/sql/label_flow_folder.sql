-- uses: flow_senders
SELECT * REPLACE (coalesce(klasa_urzadzen, 'unknown') AS klasa_urzadzen) FROM flow_senders WHERE flow_file LIKE '%.csv'

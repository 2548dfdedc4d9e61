-- uses: flow_senders
SELECT * FROM flow_senders WHERE klasa_urzadzen IS NOT NULL

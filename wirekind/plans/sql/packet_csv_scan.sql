-- uses: export_cells
WITH headers AS (
    SELECT export_file, cell AS field, min(place) AS place FROM export_cells WHERE line_no = 1 GROUP BY ALL
), typed AS (
    SELECT export_file, line_no, field, cell,
           CASE WHEN field = 'ip.flags.df' AND lower(trim(cell)) IN ('true', 'false')
                THEN (lower(trim(cell)) = 'true')::INT::TEXT
                WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN trim(cell) END AS digits,
           if(isfinite(try_cast(digits AS DOUBLE)), try_cast(digits AS DOUBLE), NULL) AS fraction,
           if(fraction = floor(fraction), try_cast(fraction AS INT), NULL) AS whole,
           try_cast(digits AS DECIMAL(19, 9)) AS moment,
           cell IS NOT NULL AND CASE
               WHEN field = 'frame.time_epoch' THEN moment IS NULL
               WHEN field IN ('frame.time_delta', 'frame.time_delta_displayed') THEN fraction IS NULL
               WHEN field IN ('frame.len', 'ip.proto', 'ip.len', 'ip.ttl', 'ip.flags.df', 'ip.dsfield.dscp',
                              'tcp.srcport', 'tcp.dstport', 'tcp.len', 'tcp.hdr_len', 'tcp.window_size_value',
                              'udp.srcport', 'udp.dstport', 'udp.length') THEN whole IS NULL END AS is_bad
    FROM export_cells LEFT JOIN headers USING (export_file, place)
    WHERE line_no <> 1 AND export_file IN (SELECT export_file FROM headers)
)
SELECT export_file, line_no,
       max(moment) FILTER (field = 'frame.time_epoch') AS frame_time_epoch,
       max(whole) FILTER (field = 'frame.len') AS frame_len,
       max(fraction) FILTER (field = 'frame.time_delta') AS frame_time_delta,
       max(fraction) FILTER (field = 'frame.time_delta_displayed') AS frame_time_delta_displayed,
       max(cell) FILTER (field = 'eth.src') AS eth_src,
       max(cell) FILTER (field = 'ip.src') AS ip_src,
       max(whole) FILTER (field = 'ip.proto') AS ip_proto,
       max(whole) FILTER (field = 'ip.len') AS ip_len,
       max(whole) FILTER (field = 'ip.ttl') AS ip_ttl,
       max(whole) FILTER (field = 'ip.flags.df') AS ip_flags_df,
       max(whole) FILTER (field = 'ip.dsfield.dscp') AS ip_dsfield_dscp,
       max(whole) FILTER (field = 'tcp.srcport') AS tcp_srcport,
       max(whole) FILTER (field = 'tcp.dstport') AS tcp_dstport,
       max(whole) FILTER (field = 'tcp.len') AS tcp_len,
       max(whole) FILTER (field = 'tcp.hdr_len') AS tcp_hdr_len,
       max(cell) FILTER (field = 'tcp.flags') AS tcp_flags,
       max(whole) FILTER (field = 'tcp.window_size_value') AS tcp_window_size_value,
       max(whole) FILTER (field = 'udp.srcport') AS udp_srcport,
       max(whole) FILTER (field = 'udp.dstport') AS udp_dstport,
       max(whole) FILTER (field = 'udp.length') AS udp_length,
       max(cell) FILTER (field = 'frame.protocols') AS frame_protocols,
       max(cell) FILTER (field = 'label') AS label,
       (count(*) FILTER (is_bad))::INT AS bad_cells
FROM typed
GROUP BY export_file, line_no

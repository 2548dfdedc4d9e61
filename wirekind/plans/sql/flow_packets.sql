-- Each packet that belongs to a flow, with that flow's first frame, its direction and its gap within the flow.
WITH ended AS (
    SELECT DISTINCT * EXCLUDE (arrived_at),
           if(ip_proto = 6, tcp_srcport, udp_srcport) AS src_port,
           if(ip_proto = 6, tcp_dstport, udp_dstport) AS dst_port,
           ip_src || '#' || src_port AS sender, ip_dst || '#' || dst_port AS receiver,
           [source_file, ip_proto::TEXT, least(sender, receiver), greatest(sender, receiver)] AS conversation
    FROM frames WHERE ip_proto IN (6, 17) AND sender IS NOT NULL AND receiver IS NOT NULL
), paused AS (
    SELECT *, frame_time_epoch - lag(frame_time_epoch)
                  OVER (PARTITION BY conversation ORDER BY frame_time_epoch, frame_number) AS pause
    FROM ended
), numbered AS (
    SELECT *, count(*) FILTER (pause > 120)
                  OVER (PARTITION BY conversation ORDER BY frame_time_epoch, frame_number) AS flow_no
    FROM paused
)
SELECT *, first(frame_number) OVER flow AS first_frame, sender = first(sender) OVER flow AS is_forward,
       if(pause <= 120, pause::DOUBLE, NULL) AS gap
FROM numbered
WINDOW flow AS (PARTITION BY conversation, flow_no ORDER BY frame_time_epoch, frame_number)

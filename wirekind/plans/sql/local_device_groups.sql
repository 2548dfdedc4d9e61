WITH RECURSIVE local_frames AS (
    SELECT ip_src, ip_dst FROM frames WHERE ip_src LIKE '10.%' AND ip_dst LIKE '10.%' AND ip_src <> ip_dst
), links(address, neighbor) AS (
    SELECT DISTINCT unnest([ip_src, ip_dst]), unnest([ip_dst, ip_src]) FROM local_frames
), reach(address, origin) AS (
    SELECT address, address FROM links
    UNION
    SELECT neighbor, origin FROM reach JOIN links USING (address) WHERE origin < neighbor
), members AS (
    SELECT address, min(origin) AS group_id FROM reach GROUP BY address
)
SELECT address, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, neighbors
FROM members JOIN (SELECT address, count(*) AS neighbors FROM links GROUP BY address) USING (address)

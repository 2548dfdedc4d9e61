-- What each version of the stored forest predicts for each IPv4 packet.
-- uses: scoring_features
WITH RECURSIVE tree_nodes AS (
    SELECT model_version, tree_no, classes, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, max_depth := 2)
    FROM forest_trees WHERE model_name = 'forest_main'
), packets AS (
    SELECT row_number() OVER (ORDER BY source_file, frame_number) AS packet, * FROM scoring_features
), inputs AS (
    SELECT packet, feature, x
    FROM (SELECT packet, COLUMNS(* EXCLUDE (packet, source_file, frame_number, eth_src, ip_src))::DOUBLE FROM packets)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (packet))))
), walk(packet, model_version, tree_no, place) AS (
    SELECT packet, unnest((SELECT list({'v': model_version, 't': tree_no, 'p': place}) FROM tree_nodes WHERE place = 0),
                          max_depth := 2)
    FROM packets
    UNION ALL
    SELECT packet, model_version, tree_no, if(x <= threshold, left_pos, right_pos)
    FROM walk JOIN tree_nodes USING (model_version, tree_no, place) JOIN inputs USING (packet, feature)
), votes AS (
    SELECT packet, model_version, generate_subscripts(leaf_probs, 1) AS class_no, unnest(leaf_probs) AS share
    FROM walk JOIN tree_nodes USING (model_version, tree_no, place)
    WHERE feature IS NULL
), winners AS (
    SELECT packet, model_version, class_no, avg(share) AS confidence
    FROM votes GROUP BY packet, model_version, class_no
    QUALIFY row_number() OVER (PARTITION BY packet, model_version ORDER BY confidence DESC, class_no) = 1
)
SELECT source_file, frame_number, model_version, packet - 1 AS sample_idx, classes[class_no] AS prediction,
       frame_time_epoch, eth_src, ip_src, confidence
FROM winners
JOIN packets USING (packet)
JOIN (SELECT DISTINCT model_version, classes FROM tree_nodes) USING (model_version)

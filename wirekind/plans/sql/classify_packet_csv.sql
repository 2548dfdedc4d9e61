-- uses: prepare_scoring_table
WITH RECURSIVE tree_nodes AS (
    SELECT model_version, tree_no, classes, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, max_depth := 2)
    FROM forest_trees
    WHERE model_name = 'forest_main' AND model_version = (
        SELECT max_by(model_version, try_cast(model_version AS BIGINT))
        FROM model_registry WHERE model_name = 'forest_main' AND stage = 'Staging')
), packets AS (
    SELECT row_number() OVER (ORDER BY export_file, line_no) AS packet, * FROM prepare_scoring_table
), inputs AS (
    SELECT packet, feature, x
    FROM (SELECT packet, COLUMNS(* EXCLUDE (packet, export_file, line_no, eth_src, ip_src))::DOUBLE FROM packets)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (packet))))
), walk(packet, tree_no, place) AS (
    SELECT packet, unnest((SELECT list(tree_no) FROM tree_nodes WHERE place = 0)), 0 FROM packets
    UNION ALL
    SELECT packet, tree_no, if(x <= threshold, left_pos, right_pos)
    FROM walk JOIN tree_nodes USING (tree_no, place) JOIN inputs USING (packet, feature)
), votes AS (
    SELECT packet, model_version, unnest(classes) AS class_name, generate_subscripts(leaf_probs, 1) AS class_no,
           unnest(leaf_probs) AS share
    FROM walk JOIN tree_nodes USING (tree_no, place)
    WHERE feature IS NULL
), winners AS (
    SELECT packet, model_version, class_name, avg(share) AS confidence
    FROM votes GROUP BY packet, model_version, class_name, class_no
    QUALIFY row_number() OVER (PARTITION BY packet ORDER BY confidence DESC, class_no) = 1
)
SELECT export_file, line_no, 'forest_main' AS model_name, 'Staging' AS model_stage, model_version,
       row_number() OVER (PARTITION BY export_file ORDER BY line_no) - 1 AS sample_idx,
       if(round(confidence, 9) < 0.5, 'unknown', class_name) AS prediction, frame_time_epoch, eth_src, ip_src, confidence
FROM winners JOIN packets USING (packet)

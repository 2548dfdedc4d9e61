-- uses: training_features
SELECT source_file, frame_number,
       list_value(*COLUMNS(* EXCLUDE (source_file, frame_number, label)))::DOUBLE[] AS features,
       label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_index
FROM training_features

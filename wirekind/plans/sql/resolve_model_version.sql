WITH winners AS (
    SELECT model_name, model_version, coalesce(stage = 'Production', false) AS live
    FROM model_registry
    WHERE regexp_full_match(model_version, '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY model_name
                               ORDER BY live DESC, model_version::BIGINT DESC, model_version DESC) = 1
)
SELECT model_name, model_version,
       CASE WHEN live THEN 'production' WHEN NOT live THEN 'highest' ELSE 'none' END AS chosen_by,
       'models:/' || model_name || '/' || if(live, 'Production', model_version) AS model_uri
FROM (SELECT DISTINCT model_name FROM model_registry) LEFT JOIN winners USING (model_name)

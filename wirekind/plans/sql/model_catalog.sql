WITH entries AS (
    SELECT model_name, model_version, stage,
           [to_json(t.tag_name)::TEXT || ': ' || coalesce(to_json(t.tag_value)::TEXT, 'null') FOR t IN tags] AS members,
           '{' || coalesce(array_to_string(members, ', '), '') || '}' AS tag_text
    FROM model_registry
)
SELECT model_name AS model, coalesce(v.model_version, '') AS version,
       CASE WHEN v.model_version IS NULL THEN '' WHEN v.stage <> '' THEN v.stage ELSE 'None' END AS stage,
       coalesce(m.tag_text, '{}') AS model_tags, coalesce(v.tag_text, '{}') AS version_tags
FROM (SELECT * FROM entries WHERE model_version IS NULL) m
FULL JOIN (SELECT * FROM entries WHERE model_version IS NOT NULL) v USING (model_name)

-- Declared and defined columns side by side, where they differ.
SELECT batch_id, field_name, entity, field_type AS declared_type, expected_type,
    CASE WHEN expected_type IS NULL THEN 'added'
        WHEN place IS NULL THEN if(required, 'missing_mandatory', 'missing_optional')
        WHEN field_type || '>' || expected_type IN ('int>bigint', 'int>float', 'bigint>float')
            THEN 'widened'
        ELSE 'incompatible' END AS change,
    change IN ('missing_mandatory', 'incompatible') AS blocking
FROM (SELECT batch_id, e.* FROM manifests JOIN defined_fields e USING (entity))
FULL JOIN (FROM declared_fields SEMI JOIN definitions USING (entity))
    USING (batch_id, entity, field_name)
WHERE (field_type = expected_type) IS NOT TRUE

-- Hash-like and email-like values in each text column of each customer layer.
WITH layers (layer, document) AS (
    SELECT 'bronze', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'silver', to_json(t) FROM clean_customers t
    UNION ALL SELECT 'gold', to_json(t) FROM current_customers t
    UNION ALL SELECT unnest(['bronze', 'silver', 'gold']), NULL
),
counts AS (
    SELECT layer, field_name, count(text) AS filled,
        count(*) FILTER (text SIMILAR TO '[0-9a-f]{64}') AS hash_like,
        count(*) FILTER (regexp_matches(text, '[A-Za-z0-9]@[A-Za-z0-9]')) AS email_like
    FROM (SELECT *, document ->> field_name AS text
        FROM (SELECT 'customers' AS entity, * FROM layers) JOIN defined_fields USING (entity)
        WHERE expected_type = 'string')
    GROUP BY ALL
)
SELECT *,
    if(field_name IN ('customer_email', 'customer_password'), filled - hash_like, email_like)
        AS exposed,
    layer <> 'bronze' AND exposed > 0 AS violation
FROM counts

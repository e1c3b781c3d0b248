-- The rows and final stage of each batch of the daily run, without its random id.
WITH landed AS (
    SELECT source_name, entity, f FROM landable WHERE entity NOT IN ('orders', 'order_items')
    UNION ALL SELECT source_name, 'orders', f FROM window_orders
    UNION ALL SELECT source_name, 'order_items', f FROM window_items
),
graded AS (
    SELECT source_name, entity, try_cast(f[1] AS BIGINT) AS row_key,
        list_bool_and([CASE split_part(fields[n], ':', 2)
            WHEN 'bigint!' THEN f[n] SIMILAR TO ' *[+-]?\d+ *'
                AND try_cast(f[n] AS BIGINT) IS NOT NULL
            WHEN 'int!' THEN f[n] SIMILAR TO ' *[+-]?\d+ *' AND try_cast(f[n] AS INT) IS NOT NULL
            WHEN 'float!' THEN f[n] SIMILAR TO ' *[+-]?\d+(\.\d+)? *'
            WHEN 'float' THEN f[n] SIMILAR TO ' *([+-]?\d+(\.\d+)?)? *'
            ELSE true END FOR n IN generate_series(1, len(f))]) AS sound
    FROM landed JOIN definitions USING (entity)
),
batches AS (
    SELECT source_name, entity, count(sound) AS landed_rows,
        count(DISTINCT row_key) FILTER (sound) AS silver_rows
    FROM (SELECT DISTINCT source_name, entity FROM source_lines JOIN definitions USING (entity))
    LEFT JOIN graded USING (source_name, entity)
    GROUP BY ALL
)
SELECT * EXCLUDE (stage), if(stage = 'LOADED', silver_rows, 0) AS loaded_rows, stage
FROM (
    SELECT *, CASE WHEN landed_rows = 0 THEN 'QUARANTINED'
        WHEN source_name IN (FROM gated_sources) THEN 'TRANSFORMED' ELSE 'LOADED' END AS stage
    FROM batches)

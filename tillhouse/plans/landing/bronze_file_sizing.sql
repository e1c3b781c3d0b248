-- Rows per file from the mean width of each export's first thousand records, written out again.
WITH widths AS (
    SELECT source_name, entity,
        row_number() OVER (PARTITION BY source_name, entity ORDER BY line_no) AS place,
        1 + strlen(array_to_string([
            if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
            FOR field IN f], ',')) AS width
    FROM landable
),
exports AS (
    SELECT source_name, entity, count(place) AS row_count,
        avg(width) FILTER (place <= 1000) AS avg_row_bytes
    FROM (SELECT DISTINCT source_name, entity FROM source_lines JOIN definitions USING (entity))
    LEFT JOIN widths USING (source_name, entity)
    GROUP BY ALL
)
SELECT *, least(greatest(floor(134217728 / avg_row_bytes), 50000), 500000)::INT AS rows_per_file,
    greatest(ceil(row_count / rows_per_file), 1)::INT AS file_count
FROM exports

-- What becomes of each entity's raw rows, per ingest date.
WITH counts AS (
    SELECT entity, ingest_date, count(*) AS rows_in, count(*) FILTER (unreadable) AS bad_cast,
        count(*) FILTER (incomplete AND NOT unreadable) AS null_mandatory,
        count(*) FILTER (sound) AS sound_rows,
        count(DISTINCT content) FILTER (sound) AS versions,
        count(DISTINCT row_key) FILTER (sound) AS rows_out
    FROM (SELECT *, NOT (unreadable OR incomplete) AS sound FROM all_typed)
    GROUP BY ALL
)
SELECT entity, ingest_date, rows_in, bad_cast, null_mandatory,
    sound_rows - versions AS exact_repeats, versions - rows_out AS duplicate_pk, rows_out
FROM counts

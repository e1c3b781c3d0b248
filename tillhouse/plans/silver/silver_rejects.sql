-- Unsound items with their repeats, and the distinct sound ones that are not in silver.
SELECT * EXCLUDE (arrived_at, unreadable, incomplete),
    CASE WHEN unreadable THEN 'bad_cast' WHEN incomplete THEN 'null_mandatory'
        ELSE 'duplicate_pk' END AS reject_reason
FROM (
    SELECT * FROM typed_items WHERE unreadable OR incomplete
    UNION ALL
    (SELECT * FROM typed_items WHERE NOT (unreadable OR incomplete) EXCEPT SELECT *
        FROM clean_items))

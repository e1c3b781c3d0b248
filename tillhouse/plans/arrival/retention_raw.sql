-- The age of each raw object and what is due for it.
SELECT object_key, (DATE '2026-04-01' - modified_on)::INT AS age_days,
    CASE WHEN age_days >= 180 THEN 'expire' WHEN age_days >= 30 THEN 'archive' ELSE 'keep' END
        AS action,
    modified_on + CASE action WHEN 'keep' THEN 30 WHEN 'archive' THEN 180 END AS next_action_on,
    strlen(body) AS byte_count
FROM (SELECT *, make_timestamp(epoch_us(modified_at))::DATE AS modified_on FROM landed_files)
WHERE starts_with(object_key, 'raw/')

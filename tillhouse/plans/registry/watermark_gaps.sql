-- The ends of loaded windows that no other window continues, up to the next window's start.
WITH covered AS (
    SELECT source_name, entity, coalesce(opens, '-infinity') AS opens, closes FROM batch_windows
    WHERE load_type = 'incremental' AND is_loaded AND closes > coalesce(opens, '-infinity')
)
SELECT a.source_name, a.entity, a.closes AS gap_start, min(b.opens) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours, gap_hours > 24 AS over_rpo
FROM covered a
JOIN covered b ON b.source_name = a.source_name AND b.entity = a.entity AND b.opens > a.closes
WHERE NOT EXISTS (
    SELECT 1 FROM covered c
    WHERE c.source_name = a.source_name AND c.entity = a.entity
        AND c.opens <= a.closes AND c.closes > a.closes)
GROUP BY a.source_name, a.entity, a.closes

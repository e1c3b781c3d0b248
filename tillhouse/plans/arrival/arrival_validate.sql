-- The verdict on each batch that the registry doesn't show as settled.
SELECT batch_id, entity, skipped, if(skipped, NULL, m.reason = 'ok') AS ok,
    if(skipped, NULL, m.reason) AS reason
FROM (SELECT *, batch_id IN (FROM settled) AS skipped FROM checked_manifests) m

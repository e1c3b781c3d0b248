-- The current customers, and whether the latest snapshot has them.
SELECT * EXCLUDE (ingest_date, arrived_at, unreadable, incomplete),
    ingest_date = (SELECT max(ingest_date) FROM clean_customers) AS in_latest_snapshot
FROM current_customers

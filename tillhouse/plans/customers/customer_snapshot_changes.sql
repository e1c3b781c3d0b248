-- Each snapshot joined in full to the one before.
WITH steps AS (
    SELECT ingest_date AS later_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date
    FROM (SELECT DISTINCT ingest_date FROM clean_customers)
    QUALIFY previous_date IS NOT NULL
),
snapshots AS (SELECT customer_id, ingest_date, to_json(c) AS document FROM clean_customers c)
SELECT later_date AS ingest_date, customer_id, previous_date,
    CASE WHEN a.document IS NULL THEN 'added' WHEN b.document IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    if(change = 'changed', [name FOR name IN [
            'customer_fname', 'customer_lname', 'customer_email', 'customer_password',
            'customer_street', 'customer_city', 'customer_state', 'customer_zipcode']
        IF (a.document ->> name) IS DISTINCT FROM (b.document ->> name)], []) AS changed_columns
FROM (FROM steps JOIN snapshots ON ingest_date = previous_date) a
FULL JOIN (FROM steps JOIN snapshots ON ingest_date = later_date) b
    USING (later_date, previous_date, customer_id)
WHERE change <> 'changed' OR len(changed_columns) > 0

-- The transitive closure of the links between current customers.
WITH RECURSIVE links (a, b) AS (
    SELECT x.customer_id, y.customer_id
    FROM current_customers x JOIN current_customers y USING (customer_email)
    WHERE customer_email <> sha256('')
    UNION ALL
    SELECT x.customer_id, y.customer_id
    FROM current_customers x JOIN current_customers y USING (customer_street, customer_zipcode)
    WHERE customer_street <> '' AND customer_zipcode <> ''
),
connected (customer_id, other) AS (
    SELECT customer_id, customer_id FROM current_customers
    UNION SELECT customer_id, b FROM connected JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM connected GROUP BY ALL

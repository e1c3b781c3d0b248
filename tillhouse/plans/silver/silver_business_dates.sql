-- Current orders by the day that they were placed.
SELECT order_day AS business_date, count(*) AS orders,
    count(DISTINCT order_customer_id) AS customers,
    min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date,
    count(*) FILTER (ingest_date > order_day + 1) AS late_orders
FROM current_orders GROUP BY ALL

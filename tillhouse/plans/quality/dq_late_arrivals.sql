-- The ages of orders in their first silver row, by month.
WITH ages AS (
    SELECT date_trunc('month', ingest_date)::DATE AS ingest_month,
        (ingest_date - order_date::DATE)::INT AS age_days, count(*) AS orders
    FROM (FROM clean_orders QUALIFY ingest_date = min(ingest_date) OVER (PARTITION BY order_id))
    GROUP BY ALL
)
SELECT *, orders / sum(orders) OVER (PARTITION BY ingest_month) AS month_share,
    sum(orders) OVER (PARTITION BY ingest_month ORDER BY age_days)
        / sum(orders) OVER (PARTITION BY ingest_month) AS cumulative_share,
    age_days > 2 AS beyond_lookback, age_days > 7 AS stale
FROM ages

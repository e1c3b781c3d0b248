-- The orders in gold after the daily run, without their random batch id.
SELECT order_id, order_date, order_customer_id, order_status, source_name, 1 AS times_landed
FROM run_orders ANTI JOIN gated_sources USING (source_name)
QUALIFY source_name = max(source_name) OVER (PARTITION BY order_id)

WITH silver_orders AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT order_id, trim(order_number, ' ') AS order_number, customer_id, trim(email, ' ') AS email, order_date, updated_at, trim(channel, ' ') AS channel, trim(source, ' ') AS source, trim(financial_status, ' ') AS financial_status, trim(currency, ' ') AS currency, total_amount, trim(discount_code, ' ') AS discount_code, line_items, shipping_address, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_orders
  WHERE NOT (order_id IS NULL AND order_number IS NULL AND customer_id IS NULL AND email IS NULL AND order_date IS NULL AND updated_at IS NULL AND channel IS NULL AND source IS NULL AND financial_status IS NULL AND currency IS NULL AND total_amount IS NULL AND discount_code IS NULL AND line_items IS NULL AND shipping_address IS NULL))
) WHERE rn = 1)

SELECT CAST(timezone('UTC', order_date) AS DATE) AS report_date, channel, source,
       COUNT(order_id) AS order_count,
       CAST(SUM(total_amount) AS DECIMAL(28, 2)) AS revenue,
       COUNT(DISTINCT customer_id) AS unique_customers,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(total_amount) AS aov
FROM silver_orders
GROUP BY ALL

WITH silver_orders AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT order_id, trim(order_number, ' ') AS order_number, customer_id, trim(email, ' ') AS email, order_date, updated_at, trim(channel, ' ') AS channel, trim(source, ' ') AS source, trim(financial_status, ' ') AS financial_status, trim(currency, ' ') AS currency, total_amount, trim(discount_code, ' ') AS discount_code, line_items, shipping_address, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_orders
  WHERE NOT (order_id IS NULL AND order_number IS NULL AND customer_id IS NULL AND email IS NULL AND order_date IS NULL AND updated_at IS NULL AND channel IS NULL AND source IS NULL AND financial_status IS NULL AND currency IS NULL AND total_amount IS NULL AND discount_code IS NULL AND line_items IS NULL AND shipping_address IS NULL))
) WHERE rn = 1),
silver_payments AS (SELECT DISTINCT * FROM (SELECT payment_id, order_id, trim(kind, ' ') AS kind, trim(status, ' ') AS status, amount, trim(currency, ' ') AS currency, trim(gateway, ' ') AS gateway, processed_at, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_payments
  WHERE NOT (payment_id IS NULL AND order_id IS NULL AND kind IS NULL AND status IS NULL AND amount IS NULL AND currency IS NULL AND gateway IS NULL AND processed_at IS NULL)))
,
paid AS (
  SELECT order_id, CAST(SUM(amount) AS DECIMAL(28, 2)) AS paid_amount
  FROM silver_payments WHERE status = 'success' AND order_id IS NOT NULL GROUP BY order_id
), orders AS (
  SELECT o.*, p.paid_amount,
    CASE WHEN p.paid_amount IS NULL OR p.paid_amount <= 0 THEN 'unpaid'
         WHEN o.total_amount IS NOT NULL AND p.paid_amount >= o.total_amount THEN 'paid'
         ELSE 'partial' END AS payment_status
  FROM silver_orders o LEFT JOIN paid p ON o.order_id = p.order_id
), fact_orders AS (
  SELECT order_id, customer_id, CAST(timezone('UTC', order_date) AS DATE) AS report_date, channel, source,
         l.line_number, l.sku, l.quantity, l.line_amount, total_amount, paid_amount, payment_status
  FROM orders, UNNEST(line_items) AS u(l)
  UNION ALL
  SELECT order_id, customer_id, CAST(timezone('UTC', order_date) AS DATE), channel, source,
         NULL, NULL, NULL, total_amount, total_amount, paid_amount, payment_status
  FROM orders WHERE line_items IS NULL OR len(line_items) = 0
)
SELECT * FROM fact_orders

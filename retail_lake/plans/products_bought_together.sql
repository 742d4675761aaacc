WITH silver_orders AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT order_id, trim(order_number, ' ') AS order_number, customer_id, trim(email, ' ') AS email, order_date, updated_at, trim(channel, ' ') AS channel, trim(source, ' ') AS source, trim(financial_status, ' ') AS financial_status, trim(currency, ' ') AS currency, total_amount, trim(discount_code, ' ') AS discount_code, line_items, shipping_address, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_orders
  WHERE NOT (order_id IS NULL AND order_number IS NULL AND customer_id IS NULL AND email IS NULL AND order_date IS NULL AND updated_at IS NULL AND channel IS NULL AND source IS NULL AND financial_status IS NULL AND currency IS NULL AND total_amount IS NULL AND discount_code IS NULL AND line_items IS NULL AND shipping_address IS NULL))
) WHERE rn = 1), baskets AS (
  SELECT DISTINCT o.id, upper(trim(l.sku, ' ')) AS sku
  FROM (SELECT row_number() OVER () AS id, line_items FROM silver_orders) AS o, UNNEST(o.line_items) AS u(l)
  WHERE upper(trim(l.sku, ' ')) <> ''
), sold AS (SELECT sku, COUNT(*) AS orders FROM baskets GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS orders_together, ANY_VALUE(x.orders) AS orders_a, ANY_VALUE(y.orders) AS orders_b,
       COUNT(*) * (SELECT COUNT(DISTINCT id) FROM baskets) / CAST(ANY_VALUE(x.orders) * ANY_VALUE(y.orders) AS DOUBLE) AS lift
FROM baskets AS a JOIN baskets AS b ON a.id = b.id AND a.sku < b.sku
JOIN sold AS x ON x.sku = a.sku JOIN sold AS y ON y.sku = b.sku
GROUP BY a.sku, b.sku

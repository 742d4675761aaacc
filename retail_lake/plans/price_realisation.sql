WITH silver_orders AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT order_id, trim(order_number, ' ') AS order_number, customer_id, trim(email, ' ') AS email, order_date, updated_at, trim(channel, ' ') AS channel, trim(source, ' ') AS source, trim(financial_status, ' ') AS financial_status, trim(currency, ' ') AS currency, total_amount, trim(discount_code, ' ') AS discount_code, line_items, shipping_address, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_orders
  WHERE NOT (order_id IS NULL AND order_number IS NULL AND customer_id IS NULL AND email IS NULL AND order_date IS NULL AND updated_at IS NULL AND channel IS NULL AND source IS NULL AND financial_status IS NULL AND currency IS NULL AND total_amount IS NULL AND discount_code IS NULL AND line_items IS NULL AND shipping_address IS NULL))
) WHERE rn = 1), lines AS (
  SELECT row_number() OVER () AS id, order_date, upper(trim(currency, ' ')) AS currency,
         NULLIF(upper(trim(l.sku, ' ')), '') AS sku, l.quantity AS quantity, l.unit_price AS unit_price
  FROM silver_orders, UNNEST(line_items) AS u(l)
), priced AS (
  SELECT l.*, p.price, row_number() OVER (PARTITION BY l.id ORDER BY p.updated_at DESC NULLS LAST, p.product_id DESC,
         p._ingestion_date DESC, trim(p._raw_filename, ' ') DESC, p.price DESC) AS rn
  FROM lines AS l LEFT JOIN shop_products AS p
    ON upper(trim(p.sku, ' ')) = l.sku AND upper(trim(p.currency, ' ')) = l.currency AND l.currency <> ''
   AND p.price IS NOT NULL AND p.updated_at <= l.order_date
), judged AS (
  SELECT *, price IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AS ok FROM priced WHERE rn = 1
), sums AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS report_date, sku,
         COUNT(*) FILTER (ok) AS priced_lines, COUNT(*) FILTER (NOT ok) AS other_lines,
         CAST(COALESCE(SUM(quantity) FILTER (ok), 0) AS BIGINT) AS units,
         CAST(COALESCE(SUM(quantity * price) FILTER (ok), 0) AS DECIMAL(28, 2)) AS list_value,
         CAST(COALESCE(SUM(quantity * unit_price) FILTER (ok), 0) AS DECIMAL(28, 2)) AS sold_value
  FROM judged GROUP BY ALL
)
SELECT *, CAST(sold_value AS DOUBLE) / NULLIF(CAST(list_value AS DOUBLE), 0) AS realisation FROM sums

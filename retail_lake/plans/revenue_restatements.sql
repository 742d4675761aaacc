WITH landed AS (SELECT *
  FROM (SELECT order_id, trim(order_number, ' ') AS order_number, customer_id, trim(email, ' ') AS email, order_date, updated_at, trim(channel, ' ') AS channel, trim(source, ' ') AS source, trim(financial_status, ' ') AS financial_status, trim(currency, ' ') AS currency, total_amount, trim(discount_code, ' ') AS discount_code, line_items, shipping_address, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_orders
  WHERE NOT (order_id IS NULL AND order_number IS NULL AND customer_id IS NULL AND email IS NULL AND order_date IS NULL AND updated_at IS NULL AND channel IS NULL AND source IS NULL AND financial_status IS NULL AND currency IS NULL AND total_amount IS NULL AND discount_code IS NULL AND line_items IS NULL AND shipping_address IS NULL))
), days AS (SELECT DISTINCT _ingestion_date AS day FROM landed), known AS (
  SELECT day, CAST(timezone('UTC', order_date) AS DATE) AS report_date, COALESCE(total_amount, 0) AS amount
  FROM (SELECT d.day, l.*, row_number() OVER (PARTITION BY d.day, order_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC, _raw_filename DESC) AS rn
        FROM days AS d JOIN landed AS l ON l._ingestion_date <= d.day)
  WHERE rn = 1
), dates AS (SELECT DISTINCT report_date FROM known), totals AS (
  SELECT t.report_date, d.day, COUNT(k.day) AS orders, COALESCE(SUM(k.amount), 0) AS revenue
  FROM dates AS t CROSS JOIN days AS d LEFT JOIN known AS k ON k.day = d.day AND k.report_date IS NOT DISTINCT FROM t.report_date
  GROUP BY ALL
), steps AS (
  SELECT *, LAG(orders, 1, 0) OVER w AS orders_before, LAG(revenue, 1, 0) OVER w AS revenue_before
  FROM totals WINDOW w AS (PARTITION BY report_date ORDER BY day)
)
SELECT report_date, day AS landed_on, orders_before, orders AS orders_after,
       CAST(revenue_before AS DECIMAL(28, 2)) AS revenue_before, CAST(revenue AS DECIMAL(28, 2)) AS revenue_after
FROM steps WHERE orders <> orders_before OR revenue <> revenue_before

WITH silver_orders AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT order_id, trim(order_number, ' ') AS order_number, customer_id, trim(email, ' ') AS email, order_date, updated_at, trim(channel, ' ') AS channel, trim(source, ' ') AS source, trim(financial_status, ' ') AS financial_status, trim(currency, ' ') AS currency, total_amount, trim(discount_code, ' ') AS discount_code, line_items, shipping_address, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_orders
  WHERE NOT (order_id IS NULL AND order_number IS NULL AND customer_id IS NULL AND email IS NULL AND order_date IS NULL AND updated_at IS NULL AND channel IS NULL AND source IS NULL AND financial_status IS NULL AND currency IS NULL AND total_amount IS NULL AND discount_code IS NULL AND line_items IS NULL AND shipping_address IS NULL))
) WHERE rn = 1), silver_events AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT event_id, trim(session_id, ' ') AS session_id, visitor_id, customer_id, event_ts, trim(event_type, ' ') AS event_type, trim(page_url, ' ') AS page_url, order_id, revenue, trim(properties, ' ') AS properties, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM web_events
  WHERE NOT (event_id IS NULL AND session_id IS NULL AND visitor_id IS NULL AND customer_id IS NULL AND event_ts IS NULL AND event_type IS NULL AND page_url IS NULL AND order_id IS NULL AND revenue IS NULL AND properties IS NULL))
) WHERE rn = 1), purchases AS (
  SELECT order_id, COUNT(*) AS n, CAST(SUM(revenue) AS DECIMAL(28, 2)) AS revenue
  FROM silver_events WHERE lower(event_type) = 'purchase' GROUP BY order_id
)
SELECT COALESCE(o.order_id, p.order_id) AS order_id, CAST(timezone('UTC', o.order_date) AS DATE) AS report_date, o.source,
       o.total_amount AS order_total, COALESCE(p.n, 0) AS purchase_events, p.revenue AS tracked_revenue,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN p.n IS NULL THEN 'untracked' WHEN p.n > 1 THEN 'repeated'
            WHEN p.revenue = o.total_amount THEN 'matched' ELSE 'amount_differs' END AS status
FROM silver_orders AS o FULL JOIN purchases AS p ON o.order_id IS NOT DISTINCT FROM p.order_id

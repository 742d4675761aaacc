WITH silver_events AS (
SELECT *, DATE '2026-07-01' AS _processing_date, TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _processing_timestamp
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingestion_date DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT event_id, trim(session_id, ' ') AS session_id, visitor_id, customer_id, event_ts, trim(event_type, ' ') AS event_type, trim(page_url, ' ') AS page_url, order_id, revenue, trim(properties, ' ') AS properties, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM web_events
  WHERE NOT (event_id IS NULL AND session_id IS NULL AND visitor_id IS NULL AND customer_id IS NULL AND event_ts IS NULL AND event_type IS NULL AND page_url IS NULL AND order_id IS NULL AND revenue IS NULL AND properties IS NULL))
) WHERE rn = 1) AS t
), per_session AS (
  SELECT session_id, MIN(event_ts) AS first_event_ts,
         MAX((lower(trim(event_type, ' ')) = 'page_view')::INT) AS page_view,
         MAX((lower(trim(event_type, ' ')) = 'view_item')::INT) AS view_item,
         MAX((lower(trim(event_type, ' ')) = 'add_to_cart')::INT) AS add_to_cart,
         MAX((lower(trim(event_type, ' ')) = 'begin_checkout')::INT) AS begin_checkout,
         MAX((lower(trim(event_type, ' ')) = 'purchase')::INT) AS purchase
  FROM silver_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT CAST(first_event_ts AS DATE) AS report_date, COUNT(*) AS sessions,
       COALESCE(SUM(page_view), 0)::BIGINT AS page_view_sessions,
       COALESCE(SUM(view_item), 0)::BIGINT AS view_item_sessions,
       COALESCE(SUM(add_to_cart), 0)::BIGINT AS add_to_cart_sessions,
       COALESCE(SUM(begin_checkout), 0)::BIGINT AS begin_checkout_sessions,
       COALESCE(SUM(purchase), 0)::BIGINT AS purchase_sessions,
       COALESCE(SUM(purchase), 0) / COUNT(*) AS purchase_rate
FROM per_session GROUP BY CAST(first_event_ts AS DATE)

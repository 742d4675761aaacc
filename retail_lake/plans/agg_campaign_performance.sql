WITH silver_sessions AS (SELECT DISTINCT * FROM (SELECT trim(session_id, ' ') AS session_id, visitor_id, customer_id, session_start, session_end, trim(channel, ' ') AS channel, trim(utm_source, ' ') AS utm_source, trim(utm_medium, ' ') AS utm_medium, trim(utm_campaign, ' ') AS utm_campaign, cost, trim(device, ' ') AS device, trim(country, ' ') AS country, trim(landing_page, ' ') AS landing_page, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM web_sessions
  WHERE NOT (session_id IS NULL AND visitor_id IS NULL AND customer_id IS NULL AND session_start IS NULL AND session_end IS NULL AND channel IS NULL AND utm_source IS NULL AND utm_medium IS NULL AND utm_campaign IS NULL AND cost IS NULL AND device IS NULL AND country IS NULL AND landing_page IS NULL))),
silver_orders AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT order_id, trim(order_number, ' ') AS order_number, customer_id, trim(email, ' ') AS email, order_date, updated_at, trim(channel, ' ') AS channel, trim(source, ' ') AS source, trim(financial_status, ' ') AS financial_status, trim(currency, ' ') AS currency, total_amount, trim(discount_code, ' ') AS discount_code, line_items, shipping_address, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_orders
  WHERE NOT (order_id IS NULL AND order_number IS NULL AND customer_id IS NULL AND email IS NULL AND order_date IS NULL AND updated_at IS NULL AND channel IS NULL AND source IS NULL AND financial_status IS NULL AND currency IS NULL AND total_amount IS NULL AND discount_code IS NULL AND line_items IS NULL AND shipping_address IS NULL))
) WHERE rn = 1),
silver_ad_spend AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY spend_date, platform, campaign ORDER BY _ingestion_date DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT spend_date, trim(platform, ' ') AS platform, lower(trim(campaign, ' ')) AS campaign, impressions, clicks, spend, trim(currency, ' ') AS currency, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM ad_spend
  WHERE NOT (spend_date IS NULL AND platform IS NULL AND campaign IS NULL AND impressions IS NULL AND clicks IS NULL AND spend IS NULL AND currency IS NULL))
) WHERE rn = 1)
,
s AS (SELECT session_id, customer_id, session_start, CAST(timezone('UTC', session_start) AS DATE) AS report_date, CASE WHEN NULLIF(lower(trim(utm_campaign, ' ')), '') IS NULL THEN '(none)' ELSE lower(trim(utm_campaign, ' ')) END AS campaign FROM silver_sessions),
credit AS (
  SELECT o.order_id, o.total_amount, CAST(timezone('UTC', o.order_date) AS DATE) AS order_day,
         (SELECT struct_pack(d := s.report_date, c := s.campaign, st := s.session_start) FROM s
          WHERE o.customer_id IS NOT NULL AND s.customer_id = o.customer_id AND s.session_start <= o.order_date
          ORDER BY s.session_start DESC, s.session_id DESC LIMIT 1) AS m,
         o.order_date
  FROM silver_orders o
), orders_c AS (
  SELECT CASE WHEN m IS NOT NULL AND m.st >= order_date - INTERVAL 168 HOURS THEN m.d ELSE order_day END AS report_date,
         CASE WHEN m IS NOT NULL AND m.st >= order_date - INTERVAL 168 HOURS THEN m.c ELSE '(unattributed)' END AS campaign,
         total_amount FROM credit
), parts AS (
  SELECT report_date, campaign, COUNT(DISTINCT session_id) AS sessions, 0 AS conversions, NULL::DECIMAL(28,2) AS revenue, NULL::DECIMAL(28,2) AS spend FROM s GROUP BY ALL
  UNION ALL
  SELECT report_date, campaign, 0, COUNT(*), SUM(total_amount), NULL FROM orders_c GROUP BY ALL
  UNION ALL
  SELECT spend_date, CASE WHEN NULLIF(lower(trim(campaign, ' ')), '') IS NULL THEN '(none)' ELSE lower(trim(campaign, ' ')) END, 0, 0, NULL, SUM(spend) FROM silver_ad_spend GROUP BY ALL
)
SELECT report_date, campaign, SUM(sessions)::BIGINT AS sessions, SUM(conversions)::BIGINT AS conversions,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28,2)) AS revenue, CAST(COALESCE(SUM(spend), 0) AS DECIMAL(28,2)) AS spend,
       CASE WHEN SUM(sessions) <> 0 THEN SUM(conversions) / SUM(sessions) END AS conversion_rate,
       CASE WHEN COALESCE(SUM(spend), 0) <> 0 THEN CAST(COALESCE(SUM(revenue), 0) AS DOUBLE) / CAST(SUM(spend) AS DOUBLE) END AS roas
FROM parts GROUP BY ALL

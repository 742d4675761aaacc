WITH silver_sessions AS (SELECT DISTINCT * FROM (SELECT trim(session_id, ' ') AS session_id, visitor_id, customer_id, session_start, session_end, trim(channel, ' ') AS channel, trim(utm_source, ' ') AS utm_source, trim(utm_medium, ' ') AS utm_medium, trim(utm_campaign, ' ') AS utm_campaign, cost, trim(device, ' ') AS device, trim(country, ' ') AS country, trim(landing_page, ' ') AS landing_page, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM web_sessions
  WHERE NOT (session_id IS NULL AND visitor_id IS NULL AND customer_id IS NULL AND session_start IS NULL AND session_end IS NULL AND channel IS NULL AND utm_source IS NULL AND utm_medium IS NULL AND utm_campaign IS NULL AND cost IS NULL AND device IS NULL AND country IS NULL AND landing_page IS NULL))),
silver_events AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _ingestion_date DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT event_id, trim(session_id, ' ') AS session_id, visitor_id, customer_id, event_ts, trim(event_type, ' ') AS event_type, trim(page_url, ' ') AS page_url, order_id, revenue, trim(properties, ' ') AS properties, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM web_events
  WHERE NOT (event_id IS NULL AND session_id IS NULL AND visitor_id IS NULL AND customer_id IS NULL AND event_ts IS NULL AND event_type IS NULL AND page_url IS NULL AND order_id IS NULL AND revenue IS NULL AND properties IS NULL))
) WHERE rn = 1)
,
s1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) rn
  FROM silver_sessions) WHERE rn = 1
), ev AS (
  SELECT session_id, COUNT(*) AS event_count, COUNT(*) FILTER (WHERE lower(event_type) = 'purchase') AS conversions,
         SUM(revenue) FILTER (WHERE lower(event_type) = 'purchase') AS revenue
  FROM silver_events WHERE session_id IS NOT NULL GROUP BY session_id
), fact_sessions AS (
SELECT s.session_id, s.visitor_id, s.customer_id, CAST(timezone('UTC', s.session_start) AS DATE) AS report_date, s.session_start,
       lower(s.channel) AS channel, s.utm_source, s.utm_medium, s.utm_campaign,
       COALESCE(ev.event_count, 0) AS event_count, COALESCE(ev.conversions, 0) AS conversions,
       CAST(COALESCE(ev.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN s.customer_id IS NULL THEN lower(s.channel)
            ELSE COALESCE(last_value(CASE WHEN lower(s.channel) <> 'direct' THEN lower(s.channel) END IGNORE NULLS) OVER (
                 PARTITION BY s.customer_id ORDER BY s.session_start, s.session_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'direct')
       END AS attributed_channel
FROM s1 s LEFT JOIN ev ON s.session_id = ev.session_id)
SELECT * FROM fact_sessions

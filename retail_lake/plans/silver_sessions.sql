SELECT *, DATE '2026-07-01' AS _processing_date, TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _processing_timestamp
FROM (SELECT DISTINCT * FROM (SELECT trim(session_id, ' ') AS session_id, visitor_id, customer_id, session_start, session_end, trim(channel, ' ') AS channel, trim(utm_source, ' ') AS utm_source, trim(utm_medium, ' ') AS utm_medium, trim(utm_campaign, ' ') AS utm_campaign, cost, trim(device, ' ') AS device, trim(country, ' ') AS country, trim(landing_page, ' ') AS landing_page, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM web_sessions
  WHERE NOT (session_id IS NULL AND visitor_id IS NULL AND customer_id IS NULL AND session_start IS NULL AND session_end IS NULL AND channel IS NULL AND utm_source IS NULL AND utm_medium IS NULL AND utm_campaign IS NULL AND cost IS NULL AND device IS NULL AND country IS NULL AND landing_page IS NULL))) AS t

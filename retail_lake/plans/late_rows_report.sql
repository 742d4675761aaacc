SELECT table_name, _source_system, lag_days, COUNT(*) AS rows FROM (
  SELECT 'shop_orders' AS table_name, _source_system, CAST(_ingestion_date - CAST(timezone('UTC', updated_at) AS DATE) AS INTEGER) AS lag_days FROM shop_orders
  UNION ALL SELECT 'web_sessions', _source_system, CAST(_ingestion_date - CAST(timezone('UTC', session_start) AS DATE) AS INTEGER) FROM web_sessions
  UNION ALL SELECT 'web_events', _source_system, CAST(_ingestion_date - CAST(timezone('UTC', event_ts) AS DATE) AS INTEGER) FROM web_events
  UNION ALL SELECT 'shop_payments', _source_system, CAST(_ingestion_date - CAST(timezone('UTC', processed_at) AS DATE) AS INTEGER) FROM shop_payments
) GROUP BY ALL

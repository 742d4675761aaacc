SELECT *, DATE '2026-07-01' AS _processing_date, TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _processing_timestamp
FROM (SELECT DISTINCT * FROM (SELECT payment_id, order_id, trim(kind, ' ') AS kind, trim(status, ' ') AS status, amount, trim(currency, ' ') AS currency, trim(gateway, ' ') AS gateway, processed_at, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_payments
  WHERE NOT (payment_id IS NULL AND order_id IS NULL AND kind IS NULL AND status IS NULL AND amount IS NULL AND currency IS NULL AND gateway IS NULL AND processed_at IS NULL))) AS t

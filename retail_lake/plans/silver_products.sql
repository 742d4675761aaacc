SELECT *, DATE '2026-07-01' AS _processing_date, TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _processing_timestamp
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT product_id, trim(sku, ' ') AS sku, trim(title, ' ') AS title, price, trim(currency, ' ') AS currency, trim(status, ' ') AS status, updated_at, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_products
  WHERE NOT (product_id IS NULL AND sku IS NULL AND title IS NULL AND price IS NULL AND currency IS NULL AND status IS NULL AND updated_at IS NULL))
) WHERE rn = 1) AS t

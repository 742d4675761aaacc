SELECT *, DATE '2026-07-01' AS _processing_date, TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _processing_timestamp
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT customer_id, trim(email, ' ') AS email, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, trim(phone, ' ') AS phone, trim(country, ' ') AS country, accepts_marketing, tags, created_at, updated_at, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_customers
  WHERE NOT (customer_id IS NULL AND email IS NULL AND first_name IS NULL AND last_name IS NULL AND phone IS NULL AND country IS NULL AND accepts_marketing IS NULL AND tags IS NULL AND created_at IS NULL AND updated_at IS NULL))
) WHERE rn = 1) AS t

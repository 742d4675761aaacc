SELECT *, DATE '2026-07-01' AS _processing_date, TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _processing_timestamp
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT trim(sku, ' ') AS sku, trim(brand, ' ') AS brand, trim(category, ' ') AS category, trim(subcategory, ' ') AS subcategory, trim(category_l3, ' ') AS category_l3, trim(description, ' ') AS description, attributes, updated_at, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM pim_catalog
  WHERE NOT (sku IS NULL AND brand IS NULL AND category IS NULL AND subcategory IS NULL AND category_l3 IS NULL AND description IS NULL AND attributes IS NULL AND updated_at IS NULL))
) WHERE rn = 1) AS t

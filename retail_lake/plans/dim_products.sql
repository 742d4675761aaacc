WITH silver_products AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT product_id, trim(sku, ' ') AS sku, trim(title, ' ') AS title, price, trim(currency, ' ') AS currency, trim(status, ' ') AS status, updated_at, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_products
  WHERE NOT (product_id IS NULL AND sku IS NULL AND title IS NULL AND price IS NULL AND currency IS NULL AND status IS NULL AND updated_at IS NULL))
) WHERE rn = 1),
silver_catalog AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT trim(sku, ' ') AS sku, trim(brand, ' ') AS brand, trim(category, ' ') AS category, trim(subcategory, ' ') AS subcategory, trim(category_l3, ' ') AS category_l3, trim(description, ' ') AS description, attributes, updated_at, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM pim_catalog
  WHERE NOT (sku IS NULL AND brand IS NULL AND category IS NULL AND subcategory IS NULL AND category_l3 IS NULL AND description IS NULL AND attributes IS NULL AND updated_at IS NULL))
) WHERE rn = 1)
,
shop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY updated_at DESC NULLS LAST, product_id DESC NULLS LAST) rn
    FROM (SELECT *, NULLIF(upper(trim(sku, ' ')), '') AS k FROM silver_products) WHERE k IS NOT NULL) WHERE rn = 1
), cat AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY updated_at DESC NULLS LAST) rn
    FROM (SELECT *, NULLIF(upper(trim(sku, ' ')), '') AS k FROM silver_catalog) WHERE k IS NOT NULL) WHERE rn = 1
), dim_products AS (
SELECT COALESCE(s.k, c.k) AS sku, s.product_id, s.title, s.price, s.status, c.brand, c.category, c.subcategory, c.category_l3,
       NULLIF(concat_ws(' > ', c.category, c.subcategory, c.category_l3), '') AS category_path,
       s.k IS NOT NULL AS in_shop, c.k IS NOT NULL AS in_catalog
FROM shop s FULL JOIN cat c ON s.k = c.k)
SELECT * FROM dim_products

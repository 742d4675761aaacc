WITH silver_customers AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT customer_id, trim(email, ' ') AS email, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, trim(phone, ' ') AS phone, trim(country, ' ') AS country, accepts_marketing, tags, created_at, updated_at, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM shop_customers
  WHERE NOT (customer_id IS NULL AND email IS NULL AND first_name IS NULL AND last_name IS NULL AND phone IS NULL AND country IS NULL AND accepts_marketing IS NULL AND tags IS NULL AND created_at IS NULL AND updated_at IS NULL))
) WHERE rn = 1),
silver_contacts AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT contact_id, trim(email, ' ') AS email, trim(full_name, ' ') AS full_name, trim(segment, ' ') AS segment, trim(lifecycle_stage, ' ') AS lifecycle_stage, trim(owner_email, ' ') AS owner_email, trim(notes, ' ') AS notes, updated_at, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM crm_contacts
  WHERE NOT (contact_id IS NULL AND email IS NULL AND full_name IS NULL AND segment IS NULL AND lifecycle_stage IS NULL AND owner_email IS NULL AND notes IS NULL AND updated_at IS NULL))
) WHERE rn = 1)
,
c AS (SELECT *, NULLIF(lower(trim(email, ' ')), '') AS k FROM silver_customers),
t AS (SELECT *, NULLIF(lower(trim(email, ' ')), '') AS k FROM silver_contacts),
ck AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY customer_id DESC NULLS LAST) rn FROM c WHERE k IS NOT NULL) WHERE rn = 1),
tk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY contact_id DESC NULLS LAST) rn FROM t WHERE k IS NOT NULL) WHERE rn = 1)
SELECT ck.customer_id, tk.contact_id, COALESCE(ck.k, tk.k) AS email, ck.first_name, ck.last_name, ck.country,
       tk.full_name, tk.segment, tk.lifecycle_stage, ck.k IS NOT NULL AS in_ecommerce, tk.k IS NOT NULL AS in_crm
FROM ck FULL JOIN tk ON ck.k = tk.k
UNION ALL
SELECT customer_id, NULL, trim(email, ' '), first_name, last_name, country, NULL, NULL, NULL, true, false FROM c WHERE k IS NULL
UNION ALL
SELECT NULL, contact_id, trim(email, ' '), NULL, NULL, NULL, full_name, segment, lifecycle_stage, false, true FROM t WHERE k IS NULL

SELECT *, DATE '2026-07-01' AS _processing_date, TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _processing_timestamp
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT contact_id, trim(email, ' ') AS email, trim(full_name, ' ') AS full_name, trim(segment, ' ') AS segment, trim(lifecycle_stage, ' ') AS lifecycle_stage, trim(owner_email, ' ') AS owner_email, trim(notes, ' ') AS notes, updated_at, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM crm_contacts
  WHERE NOT (contact_id IS NULL AND email IS NULL AND full_name IS NULL AND segment IS NULL AND lifecycle_stage IS NULL AND owner_email IS NULL AND notes IS NULL AND updated_at IS NULL))
) WHERE rn = 1) AS t

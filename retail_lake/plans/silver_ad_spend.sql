SELECT *, DATE '2026-07-01' AS _processing_date, TIMESTAMPTZ '2026-07-01 06:00:00+00' AS _processing_timestamp
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY spend_date, platform, campaign ORDER BY _ingestion_date DESC NULLS LAST, _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST) AS rn
  FROM (SELECT spend_date, trim(platform, ' ') AS platform, lower(trim(campaign, ' ')) AS campaign, impressions, clicks, spend, trim(currency, ' ') AS currency, _ingestion_date, trim(_source_system, ' ') AS _source_system, trim(_raw_filename, ' ') AS _raw_filename
  FROM ad_spend
  WHERE NOT (spend_date IS NULL AND platform IS NULL AND campaign IS NULL AND impressions IS NULL AND clicks IS NULL AND spend IS NULL AND currency IS NULL))
) WHERE rn = 1) AS t

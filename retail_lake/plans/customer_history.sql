WITH versions AS (
  SELECT customer_id, updated_at, trim(email, ' ') AS email, trim(first_name, ' ') AS first_name,
         trim(last_name, ' ') AS last_name, trim(phone, ' ') AS phone, trim(country, ' ') AS country,
         accepts_marketing, tags, _ingestion_date, _raw_filename
  FROM shop_customers
  WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
), one AS (
  SELECT *, row(email, first_name, last_name, phone, country, accepts_marketing, tags) AS known
  FROM versions
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, updated_at
    ORDER BY _ingestion_date DESC NULLS LAST, _raw_filename DESC NULLS LAST, email DESC NULLS LAST,
             first_name DESC NULLS LAST, last_name DESC NULLS LAST, phone DESC NULLS LAST, country DESC NULLS LAST,
             accepts_marketing DESC NULLS LAST, tags DESC NULLS LAST) = 1
), numbered AS (
  SELECT *, row_number() OVER w AS place, lag(known) OVER w AS before
  FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
), periods AS (
  SELECT * FROM numbered WHERE place = 1 OR known IS DISTINCT FROM before
)
SELECT customer_id, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
       email, first_name, last_name, phone, country, accepts_marketing, tags
FROM periods WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)

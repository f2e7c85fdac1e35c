-- Customers whose latest observation loaded since 2026-02-01 differs from their open version.
WITH obs AS (
  SELECT customer_id, CAST(timezone('UTC', order_date) AS DATE) AS day, segment, country, region, state, city, postal_code
  FROM landed_lines
  WHERE loaded_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND customer_id IS NOT NULL AND order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(timezone('UTC', order_date) AS DATE)
          ORDER BY load_id DESC, file_id DESC, row_id DESC, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST,
          country ASC NULLS FIRST, region ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST, postal_code ASC NULLS FIRST) = 1
), latest AS (
  SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY day DESC) = 1
), open AS (
  SELECT * FROM customer_history WHERE is_current AND customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC NULLS LAST, customer_key DESC) = 1
), c AS (
  SELECT o.customer_id, v.customer_key, o.day AS observed_on, list_filter([
    CASE WHEN o.segment IS DISTINCT FROM v.segment THEN 'segment' END,
    CASE WHEN o.country IS DISTINCT FROM v.country THEN 'country' END,
    CASE WHEN o.region IS DISTINCT FROM v.region THEN 'region' END,
    CASE WHEN o.state IS DISTINCT FROM v.state THEN 'state' END,
    CASE WHEN o.city IS DISTINCT FROM v.city THEN 'city' END,
    CASE WHEN o.postal_code IS DISTINCT FROM v.postal_code THEN 'postal_code' END
  ], lambda x: x IS NOT NULL) AS changed
  FROM latest o JOIN open v USING (customer_id)
)
SELECT * FROM c WHERE len(changed) > 0

-- Customers whose stored versions break a type 2 invariant (pairs counted directly).
WITH h AS (SELECT * FROM customer_history WHERE customer_id IS NOT NULL),
base AS (
  SELECT customer_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS open_versions,
         count(*) FILTER (WHERE is_current <> (valid_to = DATE '9999-12-31')) AS bad_flags
  FROM h GROUP BY customer_id
), ov AS (
  SELECT a.customer_id, count(*) AS "overlaps"
  FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.customer_key < b.customer_key
  WHERE a.valid_from IS NOT NULL AND b.valid_from IS NOT NULL AND a.valid_from < a.valid_to AND b.valid_from < b.valid_to
    AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to
  GROUP BY a.customer_id
), g AS (
  SELECT customer_id, count(*) FILTER (WHERE valid_from > prev_to) AS gaps FROM (
    SELECT customer_id, valid_from, lag(valid_to) OVER (PARTITION BY customer_id ORDER BY valid_from ASC NULLS FIRST, customer_key) AS prev_to FROM h
  ) GROUP BY customer_id
)
SELECT customer_id, versions, open_versions, coalesce("overlaps", 0) AS overlaps, coalesce(gaps, 0) AS gaps, bad_flags
FROM base LEFT JOIN ov USING (customer_id) LEFT JOIN g USING (customer_id)
WHERE open_versions <> 1 OR coalesce("overlaps", 0) > 0 OR coalesce(gaps, 0) > 0 OR bad_flags > 0

-- Customer ids in the raw lines without a current dimension version.
SELECT customer_id, min(CAST(timezone('UTC', order_date) AS DATE)) AS first_order_date,
       max(CAST(timezone('UTC', order_date) AS DATE)) AS last_order_date, count(*) AS lines
FROM landed_lines
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_history WHERE is_current AND customer_id IS NOT NULL)
GROUP BY customer_id

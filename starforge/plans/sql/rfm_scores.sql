-- Recency, frequency and monetary scores from 1 to 5 for every customer (reference date 2027-01-09).
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), p AS (
  SELECT customer_id, CAST(DATE '2027-01-09' - max(CAST(timezone('UTC', order_date) AS DATE)) AS INT) AS recency_days,
         count(DISTINCT order_id) AS frequency, coalesce(sum(sales), 0.0) AS monetary
  FROM counted WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
), r AS (
  SELECT *, rank() OVER (ORDER BY recency_days) - 1 AS br, rank() OVER (ORDER BY frequency) - 1 AS bf,
         rank() OVER (ORDER BY monetary) - 1 AS bm, count(*) OVER () AS n FROM p
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * br / n) AS INT) AS r_score, CAST(1 + floor(5 * bf / n) AS INT) AS f_score,
       CAST(1 + floor(5 * bm / n) AS INT) AS m_score
FROM r

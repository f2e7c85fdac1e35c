-- Share of each UTC year's units bought by its top one percent of customers.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
), u AS (
  SELECT CAST(year(timezone('UTC', order_date)) AS INT) AS year, customer_id, sum(quantity) AS units
  FROM counted WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY units DESC, customer_id ASC) AS rn,
         count(*) OVER (PARTITION BY year) AS customers FROM u
)
SELECT year, customers, CAST(sum(units) AS BIGINT) AS total_units,
       CAST(sum(units) FILTER (WHERE rn <= ceil(customers / 100.0)) AS BIGINT) AS top_units,
       CASE WHEN sum(units) = 0 THEN NULL
            ELSE sum(units) FILTER (WHERE rn <= ceil(customers / 100.0)) / sum(units) END AS top_share,
       min(customer_id) FILTER (WHERE rn = 1) AS top_customer
FROM r GROUP BY year, customers

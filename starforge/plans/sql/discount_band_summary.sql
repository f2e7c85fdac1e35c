-- Lines, units and mean discount per discount band.
WITH counted AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, row_id ORDER BY load_id DESC) = 1
)
SELECT CASE WHEN discount IS NULL THEN 'unknown' WHEN discount <= 0 THEN 'none' WHEN discount <= 0.2 THEN 'low'
            WHEN discount <= 0.5 THEN 'mid' ELSE 'high' END AS band,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, avg(discount) AS avg_discount
FROM counted GROUP BY ALL

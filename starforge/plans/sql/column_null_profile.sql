-- Rows and NULL counts per load in the columns the warehouse relies on.
SELECT load_id, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
       count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
       count(*) FILTER (WHERE discount IS NULL) AS null_discount,
       count(*) FILTER (WHERE postal_code IS NULL) AS null_postal_code
FROM landed_lines GROUP BY load_id

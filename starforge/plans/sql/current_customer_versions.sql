-- Open versions of the customer dimension, unchanged.
SELECT * FROM customer_history WHERE is_current

-- Valid orders whose customer or product was never delivered.
WITH v AS (
  SELECT order_id, customer_id, product_id, src_file, landed_at FROM order_drops
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND total_amount > 0),
m AS (
  SELECT v.*, customer_id NOT IN (SELECT customer_id FROM cust_drops WHERE customer_id IS NOT NULL) AS no_c,
         product_id NOT IN (SELECT product_id FROM product_drops WHERE product_id IS NOT NULL) AS no_p FROM v)
SELECT order_id, customer_id, product_id, src_file, landed_at,
       CASE WHEN no_c AND no_p THEN 'both' WHEN no_c THEN 'customer' ELSE 'product' END AS missing
FROM m WHERE no_c OR no_p

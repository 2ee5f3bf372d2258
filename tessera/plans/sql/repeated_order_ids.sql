-- Order ids delivered more than once.
SELECT order_id, count(*) AS cnt FROM order_drops WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1

-- Customer ids holding at least one percent of order rows.
SELECT customer_id, count(*) AS rows, count(*) / (SELECT count(*) FROM order_drops) AS share
FROM order_drops GROUP BY customer_id HAVING count(*) / (SELECT count(*) FROM order_drops) >= 0.01

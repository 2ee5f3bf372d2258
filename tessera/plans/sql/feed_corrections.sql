-- Orders with at least two distinct order dates: first and final values.
WITH d AS (SELECT DISTINCT * FROM order_feed WHERE order_date IS NOT NULL),
per_date AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_date ORDER BY last_updated DESC NULLS LAST,
                   customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, customer_email DESC NULLS LAST,
                   product_id DESC NULLS LAST, product_name DESC NULLS LAST, product_category DESC NULLS LAST,
                   quantity DESC NULLS LAST, unit_price DESC NULLS LAST, payment_type DESC NULLS LAST,
                   country DESC NULLS LAST) AS rn FROM d) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date) AS a,
             row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC) AS z,
             count(*) OVER (PARTITION BY order_id) AS versions FROM per_date)
SELECT f.order_id, f.versions, f.order_date AS first_date, l.order_date AS final_date, f.quantity AS first_quantity,
       l.quantity AS final_quantity, f.unit_price AS first_price, l.unit_price AS final_price,
       f.payment_type AS first_payment, l.payment_type AS final_payment
FROM r f JOIN r l ON f.order_id = l.order_id AND f.a = 1 AND l.z = 1
WHERE f.versions >= 2

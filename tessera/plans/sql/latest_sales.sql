-- Silver sales after every load: one row per order, greatest order_date then last_updated.
SELECT order_id, order_date, customer_id, customer_name, customer_email, product_id, product_name, product_category,
       quantity, unit_price, payment_type, country, last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS LAST, last_updated DESC NULLS LAST,
        customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, customer_email DESC NULLS LAST, product_id DESC NULLS LAST,
        product_name DESC NULLS LAST, product_category DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
        payment_type DESC NULLS LAST, country DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM order_feed))
WHERE rn = 1

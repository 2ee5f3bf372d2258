-- One row per order id (NULL as one group), latest delivery first.
SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, coupon_code, src_file, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC NULLS LAST, src_file DESC NULLS LAST,
        customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST,
        total_amount DESC NULLS LAST, coupon_code DESC NULLS LAST) AS rn FROM order_drops)
WHERE rn = 1

-- Landed orders under the declared typed schema.
SELECT order_id, customer_id, product_id,
       CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                 WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
            END AS DATE) AS order_date,
       quantity, TRY_CAST(round(total_amount, 2) AS DECIMAL(12,2)) AS total_amount, src_file, landed_at
FROM order_drops

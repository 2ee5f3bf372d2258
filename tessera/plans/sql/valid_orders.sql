-- Silver order rows with all ids and positive quantity and amount.
WITH silver AS (
  SELECT order_id, customer_id, product_id,
         CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')
                   WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
              END AS TIMESTAMPTZ) AS order_date,
         quantity, total_amount, coupon_code, src_file, landed_at
  FROM order_drops)
SELECT *, CAST(year(order_date) AS INTEGER) AS year FROM silver
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND total_amount > 0

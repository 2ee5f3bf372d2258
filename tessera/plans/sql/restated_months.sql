WITH valid AS (
  SELECT order_id, quantity, total_amount, landed_at, src_file, customer_id, product_id, coupon_code, order_date AS dated
  FROM valid_silver),
months AS (SELECT DISTINCT date_trunc('month', CAST(dated AS DATE)) AS month FROM valid WHERE dated IS NOT NULL),
closing AS (
  SELECT month, v.* FROM months JOIN valid v ON v.landed_at < (month + INTERVAL 1 MONTH + INTERVAL 5 DAY)::TIMESTAMP AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY landed_at DESC, src_file DESC, customer_id DESC, product_id DESC,
                             dated DESC NULLS LAST, quantity DESC, total_amount DESC, coupon_code DESC NULLS LAST) = 1),
a AS (SELECT * FROM closing WHERE date_trunc('month', CAST(dated AS DATE)) = month),
f AS (
  SELECT *, date_trunc('month', CAST(dated AS DATE)) AS month FROM valid
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, src_file DESC, customer_id DESC, product_id DESC,
                             dated DESC NULLS LAST, quantity DESC, total_amount DESC, coupon_code DESC NULLS LAST) = 1)
SELECT CAST(month AS DATE) AS month, count(a.order_id) AS orders_at_close, coalesce(sum(a.total_amount), 0) AS amount_at_close,
       count(f.order_id) AS orders_final, coalesce(sum(f.total_amount), 0) AS amount_final,
       count(*) FILTER (WHERE a.order_id IS NULL) AS added, count(*) FILTER (WHERE f.order_id IS NULL) AS removed,
       count(*) FILTER (WHERE a.quantity <> f.quantity OR a.total_amount <> f.total_amount) AS corrected
FROM a FULL JOIN (SELECT * FROM f WHERE month IS NOT NULL) f USING (order_id, month) GROUP BY month

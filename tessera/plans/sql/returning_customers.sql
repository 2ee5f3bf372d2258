WITH latest AS (
  SELECT order_id, customer_id FROM order_feed WHERE order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC, last_updated DESC NULLS LAST, customer_id NULLS LAST) = 1),
orders AS (
  SELECT order_id, date_trunc('month', min(order_date)) AS month FROM order_feed WHERE order_date IS NOT NULL GROUP BY order_id),
placed AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort FROM orders JOIN latest USING (order_id) WHERE customer_id IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_after, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS customers, count(*) AS orders
FROM placed JOIN sizes USING (cohort) GROUP BY cohort, month

-- Failing rows per order quality rule, failing rules only.
WITH c AS (
  SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customers,
         count(*) FILTER (WHERE product_id IS NULL) AS null_products,
         count(*) FILTER (WHERE quantity <= 0) AS negative_qty,
         count(*) FILTER (WHERE total_amount <= 0) AS negative_amt,
         count(*) FILTER (WHERE quantity IS NULL) AS null_qty,
         count(*) FILTER (WHERE total_amount IS NULL) AS null_amt
  FROM order_drops)
SELECT rule, CAST(failures AS BIGINT) AS failures
FROM (UNPIVOT c ON null_order_ids, null_customers, null_products, negative_qty, negative_amt, null_qty, null_amt
      INTO NAME rule VALUE failures)
WHERE failures > 0

-- Dense keys for delivered customer ids in id order.
SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS DimCustomerKey
FROM (SELECT DISTINCT customer_id FROM cust_drops WHERE customer_id IS NOT NULL)

-- Silver products: price times 0.90 rounded to cents.
SELECT product_id, product_name, category, price, src_file, landed_at, round(price * 0.90, 2) AS discounted_price
FROM product_drops

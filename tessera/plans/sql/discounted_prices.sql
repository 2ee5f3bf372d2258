-- Product prices times 0.90, unrounded.
SELECT product_id, price, price * 0.90 AS discounted_price FROM product_drops

-- Feed rows strictly after 2024-10-01.
SELECT * FROM order_feed WHERE order_date > DATE '2024-10-01'

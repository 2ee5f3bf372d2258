-- Latest feed order date, or 1000-01-01, and the feed's row count.
SELECT coalesce(max(order_date), DATE '1000-01-01') AS high_water, count(*) AS rows FROM order_feed

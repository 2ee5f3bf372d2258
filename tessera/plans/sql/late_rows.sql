-- Rows per order drop landing more than seven days after their order date.
WITH p AS (
  SELECT src_file, landed_at,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')
              WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
         END AS ts
  FROM order_drops),
l AS (SELECT src_file, landed_at, date_diff('day', CAST(ts AS DATE), CAST(timezone('UTC', landed_at) AS DATE)) AS lag FROM p)
SELECT src_file, max(landed_at) AS landed_at, count(*) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l WHERE lag > 7 GROUP BY src_file

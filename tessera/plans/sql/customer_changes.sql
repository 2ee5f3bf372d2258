-- Customer change rows: first delivery INSERT, changed redelivery UPDATE; versions by file order.
WITH files AS (SELECT src_file, max(landed_at) AS landed_at FROM cust_drops GROUP BY src_file),
v AS (SELECT src_file, landed_at, row_number() OVER (ORDER BY landed_at, src_file) - 1 AS version FROM files),
chosen AS (
  SELECT * FROM (SELECT src_file, customer_id, first_name, last_name, email,
                 row_number() OVER (PARTITION BY src_file, customer_id ORDER BY email DESC NULLS LAST,
                                    last_name DESC NULLS LAST, first_name DESC NULLS LAST) AS rn
                 FROM cust_drops WHERE customer_id IS NOT NULL) WHERE rn = 1),
j AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, v.version, v.landed_at, c.src_file,
         lag(c.first_name) OVER w AS pf, lag(c.last_name) OVER w AS pl, lag(c.email) OVER w AS pe, lag(v.version) OVER w AS pv
  FROM chosen c JOIN v USING (src_file) WINDOW w AS (PARTITION BY c.customer_id ORDER BY v.version))
SELECT customer_id, CAST(version AS BIGINT) AS version, CASE WHEN pv IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       landed_at AS changed_at, first_name, last_name, email,
       CASE WHEN pv IS NULL THEN 'new' WHEN first_name IS DISTINCT FROM pf OR last_name IS DISTINCT FROM pl
            OR email IS DISTINCT FROM pe THEN 'changed' ELSE 'unchanged' END AS kind, src_file
FROM j

-- Current customers per trimmed, lower-cased email domain.
WITH s AS (
  SELECT customer_id, email, src_file, landed_at,
         CASE WHEN email IS NULL OR strpos(email, '@') = 0 THEN NULL ELSE split_part(email, '@', 2) END AS domains,
         first_name || ' ' || last_name AS full_name
  FROM cust_drops WHERE customer_id IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, src_file DESC,
                 email DESC NULLS LAST, full_name DESC NULLS LAST, domains DESC NULLS LAST) AS rn FROM s) WHERE rn = 1)
SELECT lower(trim(domains)) AS domain, count(*) AS customers FROM latest GROUP BY 1

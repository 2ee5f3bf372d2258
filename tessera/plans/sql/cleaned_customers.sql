-- Silver customers: domain between the first and second '@', full name.
SELECT customer_id, email, src_file, landed_at,
       CASE WHEN email IS NULL OR strpos(email, '@') = 0 THEN NULL ELSE split_part(email, '@', 2) END AS domains,
       first_name || ' ' || last_name AS full_name
FROM cust_drops

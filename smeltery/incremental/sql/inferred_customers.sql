-- The buyers that the dimension lacks, numbered on from its last key.
WITH known AS {dim_customers}
SELECT sls_cust_id AS customer_id,
    (SELECT count(*) FROM known) + row_number() OVER (ORDER BY sls_cust_id) AS customer_key,
    count(*) AS line_count, min(sls_order_dt) AS first_order_date
FROM {cleansed_sales} ANTI JOIN known ON sls_cust_id = known.customer_id
WHERE sls_cust_id IS NOT NULL
GROUP BY sls_cust_id

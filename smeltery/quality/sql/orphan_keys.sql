-- The referring values without a match in each of the five joins.
WITH sales AS {cleansed_sales}, crm AS {cleansed_customers}, orphans (link, key_value) AS (
    SELECT 'sales_customer', sls_cust_id::VARCHAR FROM sales ANTI JOIN {dim_customers} ON sls_cust_id = customer_id
    UNION ALL SELECT 'sales_product', sls_prd_key FROM sales ANTI JOIN {dim_products} ON sls_prd_key = product_number
    UNION ALL SELECT 'product_category', cat_id
    FROM {cleansed_products} ANTI JOIN {cleansed_categories} ON cat_id = id WHERE prd_end_dt IS NULL
    UNION ALL SELECT 'customer_demographics', cst_key FROM crm ANTI JOIN {cleansed_demographics} ON cst_key = cid
    UNION ALL SELECT 'customer_location', cst_key FROM crm ANTI JOIN {cleansed_locations} ON cst_key = cid
)
SELECT link, key_value, count(*) AS row_count FROM orphans GROUP BY ALL

-- What becomes of each feed's rows.
WITH counts (table_name, bronze_rows, rejected_rows, silver_rows) AS (
    SELECT 'crm_cust_info', count(*), count(*) FILTER (NOT readable), (SELECT count(*) FROM {cleansed_customers})
    FROM {customer_records}
    UNION ALL SELECT 'crm_prd_info', count(*), count(*) FILTER (NOT readable), count(*) FILTER (readable)
    FROM {product_records}
    UNION ALL SELECT 'crm_sales_details', count(*), count(*) FILTER (NOT readable), count(*) FILTER (readable)
    FROM {sales_records}
    UNION ALL SELECT 'erp_cust_az12', count(*), count(*) FILTER (NOT readable), count(*) FILTER (readable)
    FROM {demographic_records}
    UNION ALL SELECT 'erp_loc_a101', count(*), 0, count(*) FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*), 0, count(*) FROM erp_px_cat_g1v2
)
SELECT table_name, bronze_rows, rejected_rows, bronze_rows - rejected_rows - silver_rows AS dropped_rows, silver_rows,
    if(silver_rows > 0, TIMESTAMP '2025-02-01', NULL) AS dwh_create_date
FROM counts

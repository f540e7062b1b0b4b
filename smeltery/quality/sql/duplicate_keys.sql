-- Complete natural keys with more than one row.
WITH keys (table_name, key_1, key_2, row_count, distinct_rows) AS (
    SELECT 'crm_cust_info', cst_id::VARCHAR, NULL, count(*), count(DISTINCT whole)
    FROM crm_cust_info AS whole GROUP BY cst_id
    UNION ALL SELECT 'crm_prd_info', prd_key, prd_start_dt, count(*), count(DISTINCT whole)
    FROM crm_prd_info AS whole WHERE prd_start_dt IS NOT NULL GROUP BY prd_key, prd_start_dt
    UNION ALL SELECT 'crm_sales_details', sls_order_nm, sls_prd_key, count(*), count(DISTINCT whole)
    FROM crm_sales_details AS whole WHERE sls_prd_key IS NOT NULL GROUP BY sls_order_nm, sls_prd_key
    UNION ALL SELECT 'erp_cust_az12', cid, NULL, count(*), count(DISTINCT whole)
    FROM erp_cust_az12 AS whole GROUP BY cid
    UNION ALL SELECT 'erp_loc_a101', cid, NULL, count(*), count(DISTINCT whole)
    FROM erp_loc_a101 AS whole GROUP BY cid
    UNION ALL SELECT 'erp_px_cat_g1v2', id, NULL, count(*), count(DISTINCT whole)
    FROM erp_px_cat_g1v2 AS whole GROUP BY id
)
SELECT * FROM keys WHERE key_1 IS NOT NULL AND row_count > 1

-- Definitions for a WITH clause: the six feeds, joined by the accepted files that aren't resent.
new AS (SELECT * FROM {loaded_records} JOIN {resent_files} USING (file_id, feed) WHERE NOT resent),
crm_cust_info AS (
    FROM crm_cust_info UNION ALL
    SELECT numbers[1], texts[2], texts[3], texts[4], texts[5], texts[6], texts[7] FROM new WHERE feed = 'crm_cust_info'
), crm_prd_info AS (
    FROM crm_prd_info UNION ALL
    SELECT numbers[1], texts[2], texts[3], numbers[4]::INTEGER, texts[5], texts[6], texts[7]
    FROM new WHERE feed = 'crm_prd_info'
), crm_sales_details AS (
    FROM crm_sales_details UNION ALL
    SELECT texts[1], texts[2], texts[3], texts[4], texts[5], texts[6], texts[7], texts[8], texts[9]
    FROM new WHERE feed = 'crm_sales_details'
), erp_cust_az12 AS (
    FROM erp_cust_az12 UNION ALL SELECT texts[1], texts[2], texts[3] FROM new WHERE feed = 'erp_cust_az12'
), erp_loc_a101 AS (
    FROM erp_loc_a101 UNION ALL SELECT texts[1], texts[2] FROM new WHERE feed = 'erp_loc_a101'
), erp_px_cat_g1v2 AS (
    FROM erp_px_cat_g1v2 UNION ALL SELECT texts[1], texts[2], texts[3], texts[4] FROM new WHERE feed = 'erp_px_cat_g1v2'
)

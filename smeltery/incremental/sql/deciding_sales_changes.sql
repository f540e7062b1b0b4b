-- The last usable change of each order line.
WITH crm_sales_details AS (FROM crm_sales_changes)
SELECT sls_order_nm, sls_prd_key, cleansed.*, change_id AS last_change_id, op
FROM {sales_records}
WHERE sls_order_nm IS NOT NULL AND sls_prd_key IS NOT NULL AND (op = 'D' OR op IN ('I', 'U') AND readable)
QUALIFY row_number() OVER (PARTITION BY sls_order_nm, sls_prd_key ORDER BY change_id DESC) = 1

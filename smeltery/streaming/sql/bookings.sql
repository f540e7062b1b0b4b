-- The readable inserts of the sales change log, once each.
WITH crm_sales_details AS (FROM crm_sales_changes)
SELECT DISTINCT change_id, changed_at, sls_order_nm, sls_prd_key, cleansed.*
FROM {sales_records}
WHERE op = 'I' AND readable

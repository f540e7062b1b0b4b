-- Every readable order line.
SELECT sls_order_nm, sls_prd_key, cleansed.*, TIMESTAMP '2025-02-01' AS dwh_create_date
FROM {sales_records}
WHERE readable

-- The distinct products of each order.
SELECT DISTINCT sls_order_nm AS order_number, sls_prd_key AS product
FROM {cleansed_sales}
WHERE sls_order_nm IS NOT NULL AND sls_prd_key IS NOT NULL

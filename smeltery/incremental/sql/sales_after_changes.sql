-- The lines that changes have set, and those that no change has touched.
WITH deciding AS {deciding_sales_changes}
SELECT * EXCLUDE (op) FROM deciding WHERE op <> 'D'
UNION ALL
SELECT * EXCLUDE (dwh_create_date), NULL FROM {cleansed_sales} ANTI JOIN deciding USING (sls_order_nm, sls_prd_key)

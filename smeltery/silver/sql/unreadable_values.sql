-- Each raw value for which a row is rejected, and whether its record would have lost to another anyway.
SELECT 'crm_sales_details' AS table_name, bad.column_name, sls_order_nm AS row_key, bad.raw_value, bad.reason,
    false AS unused_record
FROM (SELECT sls_order_nm, unnest(problems) AS bad FROM {sales_records})
UNION ALL
SELECT 'crm_cust_info', 'cst_create_date', cst_key, cst_create_date, 'bad_date',
    cst_id IS NULL OR EXISTS (
        FROM crm_cust_info AS other
        WHERE other.cst_id = own.cst_id AND coalesce(other.cst_create_date > own.cst_create_date, true)
    )
FROM {customer_records} AS own WHERE NOT readable
UNION ALL
SELECT 'crm_prd_info', 'prd_start_dt', prd_key, prd_start_dt, 'bad_date', false
FROM {product_records} WHERE NOT readable
UNION ALL
SELECT 'erp_cust_az12', 'bdate', cid, bdate, 'bad_date', false
FROM {demographic_records} WHERE NOT readable

-- Every order line with each matching row of both dimensions.
SELECT sls_order_nm AS order_number, product_key, customer_key, sls_order_dt AS order_date,
    sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount, sls_quantity AS quantity,
    sls_price AS price, customer_id, gender, birth_date, country, marital_status,
    product_number, product_name, category, sub_category, product_line, cost
FROM {cleansed_sales}
LEFT JOIN {dim_customers} ON sls_cust_id = customer_id
LEFT JOIN {dim_products} ON sls_prd_key = product_number

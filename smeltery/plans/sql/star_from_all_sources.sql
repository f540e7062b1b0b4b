-- Every fact, and every customer without one, once the delivered files and then both change logs are applied.
WITH {*enlarged_feeds}
SELECT sls_order_nm AS order_number, sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
    sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price, product_number, buyers.*
FROM {sales_after_changes}
LEFT JOIN {dim_products} ON sls_prd_key = product_number
FULL JOIN {live_customer_dimension} AS buyers ON sls_cust_id = customer_id

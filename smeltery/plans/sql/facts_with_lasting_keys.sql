-- The fact after the deliveries. Dimension rows that were there before keep their keys, and the others follow.
WITH old AS {dimension_identities},
{*enlarged_feeds},
keyed AS (
    SELECT now.*, coalesce(
        old.number,
        (SELECT count(*) FROM old WHERE dimension = now.dimension)
            + row_number() OVER (PARTITION BY now.dimension, old.number IS NULL ORDER BY now.number)
    ) AS lasting_key
    FROM {dimension_identities} AS now
    LEFT JOIN old ON old.dimension = now.dimension AND old.nth = now.nth
        AND old.customer_id IS NOT DISTINCT FROM now.customer_id
        AND old.product_number IS NOT DISTINCT FROM now.product_number
)
SELECT sls_order_nm AS order_number, products.lasting_key AS product_key, buyers.lasting_key AS customer_key,
    sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
    sls_quantity AS quantity, sls_price AS price, buyers.customer_id, products.product_number, products.product_id
FROM {cleansed_sales}
LEFT JOIN keyed AS buyers ON sls_cust_id = buyers.customer_id
LEFT JOIN keyed AS products ON sls_prd_key = products.product_number

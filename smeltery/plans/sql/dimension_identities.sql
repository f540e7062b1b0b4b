-- The rows of both dimensions, each known by its natural key and its place among the rows that share it.
SELECT *, row_number() OVER (PARTITION BY dimension, customer_id, product_number ORDER BY number) AS nth
FROM (
    SELECT 'customer' AS dimension, customer_key AS number, customer_id FROM {dim_customers}
    UNION ALL BY NAME
    SELECT 'product' AS dimension, product_key AS number, product_number, product_id FROM {dim_products}
)

-- The rows of each table of the star, and the sum of its surrogate keys.
SELECT 'dim_customers' AS name, count(*) AS row_count, coalesce(sum(customer_key), 0)::BIGINT AS key_sum
FROM {dim_customers}
UNION ALL SELECT 'dim_products', count(*), coalesce(sum(product_key), 0)::BIGINT FROM {dim_products}
UNION ALL SELECT 'fact_sales', count(*), (coalesce(sum(customer_key), 0) + coalesce(sum(product_key), 0))::BIGINT
FROM {fact_sales}

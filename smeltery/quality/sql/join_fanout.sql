-- The natural keys with several dimension rows, and the lines that refer to them.
WITH repeated AS (
    SELECT dimension, natural_key, count(*) AS dimension_rows
    FROM (
        SELECT 'customer' AS dimension, customer_id::VARCHAR AS natural_key FROM {dim_customers}
        UNION ALL SELECT 'product', product_number FROM {dim_products}
    )
    GROUP BY ALL HAVING count(natural_key) > 1
), lines AS (
    SELECT unnest(['customer', 'product']) AS dimension, unnest([sls_cust_id::VARCHAR, sls_prd_key]) AS natural_key,
        sls_sales
    FROM {cleansed_sales}
)
SELECT dimension, natural_key, dimension_rows, count(lines.dimension) AS line_count,
    line_count * (dimension_rows - 1) AS extra_rows,
    (coalesce(sum(sls_sales), 0) * (dimension_rows - 1))::BIGINT AS extra_sales
FROM repeated LEFT JOIN lines USING (dimension, natural_key)
GROUP BY dimension, natural_key, dimension_rows

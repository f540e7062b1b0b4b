-- Products by falling sales, classed by the share of those before them.
WITH products AS (
    SELECT sls_prd_key AS product_number, sum(sls_sales)::BIGINT AS sales_amount
    FROM {cleansed_sales} WHERE sls_prd_key IS NOT NULL GROUP BY ALL HAVING sales_amount > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(sales_amount) OVER best_first AS so_far,
        sum(sales_amount) OVER () AS whole
    FROM products WINDOW best_first AS (ORDER BY sales_amount DESC, product_number)
)
SELECT product_number, sales_amount, sales_rank, so_far::BIGINT AS cumulative_sales, CASE
    WHEN (so_far - sales_amount) * 100 < whole * 80 THEN 'A'
    WHEN (so_far - sales_amount) * 100 < whole * 95 THEN 'B'
    ELSE 'C'
END AS abc_class
FROM ranked

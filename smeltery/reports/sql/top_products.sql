-- The first ten products of each country and year.
WITH totals AS (
    SELECT country, year(order_date)::INTEGER AS order_year, product_number,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM {sales_wide} WHERE order_date IS NOT NULL AND product_number IS NOT NULL GROUP BY ALL
)
SELECT country, order_year,
    row_number() OVER (PARTITION BY country, order_year ORDER BY sales_amount DESC, product_number)::INTEGER
        AS sales_rank,
    product_number, sales_amount,
    sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY country, order_year), 0) AS sales_share
FROM totals
QUALIFY sales_rank <= 10

-- The flat export by each subset of three attributes.
SELECT grouping(country, gender, product_line)::INTEGER AS rolled_up, country, gender, product_line,
    count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM {sales_wide}
GROUP BY CUBE (country, gender, product_line)
HAVING line_count > 0

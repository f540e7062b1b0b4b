-- The flat export at four depths.
SELECT (3 - grouping(order_year) - grouping(category) - grouping(sub_category))::INTEGER AS depth,
    order_year, category, sub_category, count(*) AS line_count, count(DISTINCT order_number) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM {sales_wide})
GROUP BY ROLLUP (order_year, category, sub_category)
HAVING line_count > 0

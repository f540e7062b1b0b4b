-- The fact month by month.
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT customer_key) AS customers, count(DISTINCT product_key) AS products,
    count(*) - count(customer_key) AS lines_without_customer, count(*) - count(product_key) AS lines_without_product
FROM {fact_sales}
GROUP BY ALL

-- Each dimension row with the facts that refer to it.
SELECT product_key, product_number, category, cost,
    count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
    coalesce(sum(fact.quantity), 0)::BIGINT AS quantity, coalesce(sum(fact.sales_amount), 0)::BIGINT AS sales_amount,
    coalesce(sum(fact.sales_amount - fact.quantity::BIGINT * cost), 0)::BIGINT AS margin,
    coalesce(sum(fact.sales_amount), 0) / nullif(sum(fact.quantity), 0) AS avg_price,
    max(order_date) AS last_order_date
FROM {dim_products} LEFT JOIN {fact_sales} AS fact USING (product_key)
GROUP BY product_key, product_number, category, cost

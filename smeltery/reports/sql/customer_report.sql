-- Each dimension row with the facts that refer to it.
SELECT customer_key, customer_id, country, year(age(DATE '2025-02-01', birth_date))::INTEGER AS age,
    count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
    coalesce(sum(fact.quantity), 0)::BIGINT AS quantity, coalesce(sum(fact.sales_amount), 0)::BIGINT AS sales_amount,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    (DATE '2025-02-01' - last_order_date)::INTEGER AS recency_days,
    coalesce(sum(fact.sales_amount), 0) / nullif(order_count, 0) AS avg_order_value
FROM {dim_customers} LEFT JOIN {fact_sales} AS fact USING (customer_key)
GROUP BY customer_key, customer_id, country, birth_date

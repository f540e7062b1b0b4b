-- The dated facts by month, each beside the same month of the year before.
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
        count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM {fact_sales} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT this.*, sum(this.sales_amount) OVER (ORDER BY this.order_month)::BIGINT AS running_sales,
    prior.sales_amount AS prior_year_sales,
    (this.sales_amount - prior.sales_amount) / nullif(prior.sales_amount, 0) AS growth
FROM months AS this LEFT JOIN months AS prior ON prior.order_month + INTERVAL 1 YEAR = this.order_month

-- Each booking counts in the four windows that hold its time.
WITH categories AS (
    SELECT product_number AS sls_prd_key, arg_max_null(category, product_key) AS category
    FROM {dim_products} GROUP BY ALL
), placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {bookings} LEFT JOIN categories USING (sls_prd_key)
)
SELECT window_start, category, count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM placed
GROUP BY ALL

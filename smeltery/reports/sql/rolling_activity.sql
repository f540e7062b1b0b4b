-- Each day with the lines of that day and the 29 before.
WITH lines AS {cleansed_sales}, days AS (
    SELECT unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM lines
)
SELECT calendar_date, coalesce(sum(sls_sales) FILTER (sls_order_dt = calendar_date), 0)::BIGINT AS sales_amount,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_30d, count(DISTINCT sls_cust_id) AS customers_30d
FROM days LEFT JOIN lines ON sls_order_dt BETWEEN calendar_date - 29 AND calendar_date
GROUP BY calendar_date

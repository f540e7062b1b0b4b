-- The buyers of each first month in the months since.
WITH lines AS (
    SELECT *, date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM {cleansed_sales} WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INTEGER AS months_since,
    count(DISTINCT sls_cust_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

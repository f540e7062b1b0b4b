-- The fact's months from the sales before and after their change log.
WITH lines AS (
    SELECT stored.*, deciding.last_change_id, true AS old
    FROM {cleansed_sales} AS stored LEFT JOIN {deciding_sales_changes} AS deciding USING (sls_order_nm, sls_prd_key)
    UNION ALL BY NAME SELECT *, false AS old FROM {sales_after_changes}
)
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(last_change_id) > 0 AS affected,
    count(*) FILTER (old) AS rows_before, count(*) FILTER (NOT old) AS rows_after,
    coalesce(sum(sls_sales) FILTER (old), 0)::BIGINT AS sales_before,
    coalesce(sum(sls_sales) FILTER (NOT old), 0)::BIGINT AS sales_after
FROM lines
LEFT JOIN {dim_customers} ON sls_cust_id = customer_id
LEFT JOIN {dim_products} ON sls_prd_key = product_number
GROUP BY ALL

-- The monthly totals of the sales after their change log.
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS line_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM {sales_after_changes}
GROUP BY ALL

-- Each buyer's three figures, scored by the share of buyers who do worse.
WITH buyers AS (
    SELECT sls_cust_id AS customer_id, (DATE '2025-02-01' - max(sls_order_dt))::INTEGER AS recency_days,
        count(DISTINCT sls_order_nm) AS order_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM {cleansed_sales} WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers

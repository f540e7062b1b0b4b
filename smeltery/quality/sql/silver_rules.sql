-- The rows that fail each rule.
WITH counts (rule, checked_rows, failed_rows) AS (
    SELECT unnest([
        'order_date_missing', 'shipped_before_order', 'due_before_order', 'sales_not_positive', 'quantity_not_positive'
    ]), count(*), unnest([
        count(*) - count(sls_order_dt),
        count(*) FILTER (sls_ship_dt < sls_order_dt),
        count(*) FILTER (sls_due_dt < sls_order_dt),
        count(*) - count(*) FILTER (sls_sales > 0),
        count(*) - count(*) FILTER (sls_quantity > 0)
    ])
    FROM {cleansed_sales}
    UNION ALL
    SELECT unnest(['start_missing', 'end_before_start', 'cost_negative']), count(*), unnest([
        count(*) - count(prd_start_dt), count(*) FILTER (prd_end_dt < prd_start_dt), count(*) FILTER (prd_cost < 0)
    ])
    FROM {cleansed_products}
)
SELECT *, failed_rows = 0 AS passed FROM counts

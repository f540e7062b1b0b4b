-- Lines more than three times above or below their product's lower median.
SELECT sls_order_nm AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date, sls_price AS price,
    quantile_disc(sls_price, 0.5) OVER (PARTITION BY sls_prd_key) AS median_price
FROM {cleansed_sales}
WHERE sls_prd_key IS NOT NULL AND sls_price > 0
QUALIFY price > 3 * median_price OR 3 * price < median_price

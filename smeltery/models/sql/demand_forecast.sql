-- All 48 months of each product, regressed on their number within each calendar month.
WITH months AS (
    SELECT DISTINCT product_number, unnest(range(48)) AS number FROM {dim_products} WHERE product_number IS NOT NULL
), series AS (
    SELECT product_number, number, coalesce(sum(sls_quantity), 0) AS units
    FROM months LEFT JOIN {cleansed_sales}
        ON sls_prd_key = product_number AND date_diff('month', DATE '2021-01-01', sls_order_dt) = number
    GROUP BY ALL
), trends AS (
    SELECT product_number, sum(units)::BIGINT AS history_units, regr_slope(units, number - number % 12) AS slope
    FROM series GROUP BY ALL
), fits AS (
    SELECT product_number, history_units, number % 12 AS month,
        avg(units) + slope * (48 + min(number) - avg(number)) AS fitted
    FROM series JOIN trends USING (product_number) GROUP BY product_number, history_units, slope, month
)
SELECT product_number, make_date(2025, month + 1, 1) AS forecast_month, history_units,
    if(fitted < 0.001, 0, fitted) AS forecast_units
FROM fits

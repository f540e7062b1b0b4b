-- Each day with the lines that are open on it.
WITH periods AS (
    SELECT sls_order_dt AS ordered, sls_ship_dt AS shipped, count(*) AS lines, sum(sls_sales) AS amount
    FROM {cleansed_sales} WHERE sls_ship_dt >= sls_order_dt GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(ordered), max(shipped), INTERVAL 1 DAY))::DATE AS calendar_date FROM periods
)
SELECT calendar_date, coalesce(sum(lines), 0)::BIGINT AS open_lines, coalesce(sum(amount), 0)::BIGINT AS open_sales
FROM days LEFT JOIN periods ON ordered <= calendar_date AND calendar_date < shipped
GROUP BY calendar_date

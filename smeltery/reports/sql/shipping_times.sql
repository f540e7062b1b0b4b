-- The days to shipping of each country and month.
SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count, avg(days) AS avg_days,
    list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_days,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_days,
    count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM (SELECT *, (shipping_date - order_date)::INTEGER AS days FROM {sales_wide})
WHERE days >= 0
GROUP BY ALL

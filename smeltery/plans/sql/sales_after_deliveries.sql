-- The star's totals once the accepted files that aren't resent have joined the feeds.
WITH {*enlarged_feeds}
SELECT date_trunc('month', order_date)::DATE AS order_month, country, category, count(*) AS line_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM {sales_wide}
GROUP BY ALL

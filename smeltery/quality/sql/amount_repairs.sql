-- The readable lines by what is wrong with their amount and price.
SELECT CASE
        WHEN amount IS NULL THEN 'missing'
        WHEN amount <= 0 THEN 'not_positive'
        WHEN amount <> units * abs(price) THEN 'mismatch'
        ELSE 'kept'
    END AS sales_case,
    CASE WHEN price IS NULL THEN 'missing' WHEN price <= 0 THEN 'not_positive' ELSE 'kept' END AS price_case,
    count(*) AS line_count, coalesce(sum(amount), 0)::BIGINT AS raw_sales,
    coalesce(sum(cleansed.sls_sales), 0)::BIGINT AS clean_sales,
    count(*) FILTER ((cleansed.sls_sales = units * cleansed.sls_price) IS NOT TRUE) AS unreconciled_lines
FROM {sales_records}
WHERE readable
GROUP BY ALL

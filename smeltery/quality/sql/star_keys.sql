-- The surrogate keys of each dimension, held against those in the fact.
WITH given AS (
    SELECT dimension, key, count(*) AS holders FROM (
        SELECT 'customer' AS dimension, customer_key AS key FROM {dim_customers}
        UNION ALL SELECT 'product', product_key FROM {dim_products}
    ) GROUP BY ALL
), used AS (
    SELECT dimension, key, count(*) AS facts FROM (
        SELECT unnest(['customer', 'product']) AS dimension, unnest([customer_key, product_key]) AS key
        FROM {fact_sales}
    ) GROUP BY ALL
)
SELECT dimension, coalesce(sum(holders), 0)::BIGINT AS dimension_rows, count(*) FILTER (holders > 1) AS repeated_keys,
    coalesce(max(given.key), 0) - count(holders) AS skipped_keys, count(*) - count(facts) AS unused_keys,
    coalesce(sum(facts) FILTER (key IS NULL), 0)::BIGINT AS keyless_facts,
    coalesce(sum(facts) FILTER (key IS NOT NULL AND holders IS NULL), 0)::BIGINT AS dangling_facts
FROM given FULL JOIN used USING (dimension, key)
GROUP BY dimension

-- Each stage as a sum of signed totals of raw, cleansed and fact rows.
WITH raw AS {sales_records}, parts (stages, signs, lines, amount) AS (
    SELECT ['bronze'], [1], count(*), sum(amount) FROM raw
    UNION ALL SELECT ['rejected'], [-1], count(*), sum(amount) FROM raw WHERE NOT readable
    UNION ALL SELECT ['repairs'], [-1], count(*), sum(amount) FROM raw WHERE readable
    UNION ALL SELECT ['repairs', 'silver', 'fanout'], [1, 1, -1], count(*), sum(sls_sales) FROM {cleansed_sales}
    UNION ALL SELECT ['fanout', 'gold'], [1, 1], count(*), sum(sales_amount) FROM {fact_sales}
)
SELECT stage, sum(sign * lines)::BIGINT AS line_count, coalesce(sum(sign * amount), 0)::BIGINT AS sales_amount
FROM (SELECT unnest(stages) AS stage, unnest(signs) AS sign, lines, amount FROM parts)
GROUP BY stage

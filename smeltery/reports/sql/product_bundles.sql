-- Frequent sets with their orders, each extended by every later product of those orders.
WITH RECURSIVE contents AS {order_contents},
needed AS (SELECT greatest(10, count(DISTINCT order_number) / 10000) FROM contents),
bundles AS (
    SELECT [product] AS products, list(order_number) AS orders
    FROM contents GROUP BY product HAVING count(*) >= (FROM needed)
    UNION ALL
    SELECT list_append(products, product), list(order_number)
    FROM (SELECT products, unnest(orders) AS order_number FROM bundles) JOIN contents USING (order_number)
    WHERE product > products[-1]
    GROUP BY products, product HAVING count(*) >= (FROM needed)
)
SELECT products, len(products)::INTEGER AS set_size, len(orders) AS order_count FROM bundles WHERE len(products) > 1

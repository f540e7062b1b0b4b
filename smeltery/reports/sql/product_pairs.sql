-- The pairs of products that share three or more orders.
WITH contents AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM {order_contents})
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
    b.orders AS orders_b, count(*) * (SELECT count(DISTINCT order_number) FROM contents) / (a.orders * b.orders) AS lift
FROM contents AS a JOIN contents AS b USING (order_number)
WHERE a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING pair_orders >= 3

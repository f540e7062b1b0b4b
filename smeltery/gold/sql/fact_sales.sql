-- The flat export without the dimensions' attributes.
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
FROM {sales_wide}

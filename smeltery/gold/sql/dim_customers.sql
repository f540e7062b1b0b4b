-- The conformed customers, numbered.
WITH customers AS {cleansed_customers}
SELECT row_number() OVER (ORDER BY customer_id, gender, birth_date, country) AS customer_key, *
FROM {conformed_customers}

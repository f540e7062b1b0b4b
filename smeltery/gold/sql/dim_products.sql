-- The current product versions with their categories, numbered.
WITH products AS (
    SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
        cat AS category, subcat AS sub_category, maintenance, prd_cost AS cost, prd_line AS product_line,
        prd_start_dt AS start_date
    FROM {cleansed_products} LEFT JOIN {cleansed_categories} ON cat_id = id
    WHERE prd_end_dt IS NULL
)
SELECT row_number() OVER (
    ORDER BY start_date, product_number, product_id, product_name, category_id, category, sub_category,
        maintenance, cost, product_line
) AS product_key, *
FROM products

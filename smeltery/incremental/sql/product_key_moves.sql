-- Each product's keys in the dimension without and with the delivered records.
WITH old AS (SELECT product_number, min(product_key) AS old_key, count(*) AS size FROM {dim_products} GROUP BY ALL),
crm_prd_info AS {all_product_records},
new AS (SELECT product_number, min(product_key) AS new_key, count(*) AS size FROM {dim_products} GROUP BY ALL)
SELECT product_number, old_key, new_key, coalesce(old.size, 0) AS old_rows, coalesce(new.size, 0) AS new_rows,
    coalesce(old_key <> new_key, true) AS moved
FROM old FULL JOIN new USING (product_number)
WHERE product_number IS NOT NULL

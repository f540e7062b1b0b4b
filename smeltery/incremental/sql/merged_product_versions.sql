-- The versions from old and delivered records together.
WITH crm_prd_info AS {all_product_records}
SELECT * EXCLUDE (dwh_create_date) FROM {cleansed_products}

-- The latest readable record of each customer.
SELECT cst_id, cleansed.*, TIMESTAMP '2025-02-01' AS dwh_create_date
FROM (
    SELECT DISTINCT ON (cst_id) cst_id, cleansed
    FROM {customer_records}
    WHERE readable AND cst_id IS NOT NULL
    ORDER BY created DESC NULLS FIRST, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
)

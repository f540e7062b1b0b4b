-- The ids before the change log in order, then those that it adds.
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY old.cst_id IS NULL, cst_id) AS customer_key,
    CASE WHEN old.cst_id IS NULL THEN 'added' WHEN new.cst_id IS NULL THEN 'retired' ELSE 'kept' END AS status
FROM {cleansed_customers} AS old FULL JOIN {customers_after_changes} AS new USING (cst_id)

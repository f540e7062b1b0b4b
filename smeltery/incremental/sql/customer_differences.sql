-- The customers that the change log adds, removes or changes.
SELECT cst_id,
    CASE WHEN old.cst_id IS NULL THEN 'inserted' WHEN new.cst_id IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_type,
    list_where(
        ['cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'cst_create_date'],
        [differs AND old.cst_id IS NOT DISTINCT FROM new.cst_id FOR differs IN [
            old.cst_key IS DISTINCT FROM new.cst_key,
            old.cst_firstname IS DISTINCT FROM new.cst_firstname,
            old.cst_lastname IS DISTINCT FROM new.cst_lastname,
            old.cst_marital_status IS DISTINCT FROM new.cst_marital_status,
            old.cst_gndr IS DISTINCT FROM new.cst_gndr,
            old.cst_create_date IS DISTINCT FROM new.cst_create_date
        ]]
    ) AS changed_columns
FROM {cleansed_customers} AS old FULL JOIN {customers_after_changes} AS new USING (cst_id)
WHERE change_type <> 'updated' OR len(changed_columns) > 0

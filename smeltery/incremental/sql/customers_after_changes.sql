-- Each customer as its last change leaves it, or as it was.
SELECT * EXCLUDE (op, dwh_create_date)
FROM (
    SELECT cst_id, cleansed.*, change_id AS last_change_id, op FROM {customer_changes}
    UNION ALL BY NAME SELECT *, 'I' AS op FROM {cleansed_customers}
)
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY last_change_id DESC NULLS LAST) = 1 AND op <> 'D'

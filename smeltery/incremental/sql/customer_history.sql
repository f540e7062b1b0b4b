-- Each state that differs from the one before, until the next such state. A deleted customer's state is null.
WITH events AS (
    SELECT cst_id, change_id, changed_at, if(op <> 'D', cleansed, NULL) AS state FROM {customer_changes}
    UNION ALL
    SELECT cst_id, NULL, NULL,
        struct_pack(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date)
    FROM {cleansed_customers}
), turns AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY change_id NULLS FIRST)
)
SELECT cst_id, count(state) OVER life AS version_no, state.*, changed_at AS valid_from,
    lead(changed_at) OVER life AS valid_to
FROM turns
WINDOW life AS (PARTITION BY cst_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL

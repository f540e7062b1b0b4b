-- The customers from old and delivered records together, held against those from the old ones.
WITH old AS {cleansed_customers},
crm_cust_info AS (
    FROM crm_cust_info UNION ALL
    SELECT numbers[1], texts[2], texts[3], texts[4], texts[5], texts[6], texts[7]
    FROM {loaded_records} WHERE feed = 'crm_cust_info'
)
SELECT new.* EXCLUDE (dwh_create_date),
    CASE WHEN old.cst_id IS NULL THEN 'inserted' WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END
        AS action
FROM {cleansed_customers} AS new LEFT JOIN old ON old.cst_id = new.cst_id

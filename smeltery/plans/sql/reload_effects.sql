-- Appending the same rows doubles everything but the de-duplicated customers.
SELECT phase, table_name, bronze_rows * loads AS bronze_rows,
    silver_rows * if(table_name = 'crm_cust_info', 1, loads) AS silver_rows
FROM (SELECT *, unnest(['first', 'appended', 'rebuilt']) AS phase, unnest([1, 2, 1]) AS loads FROM {silver_load})

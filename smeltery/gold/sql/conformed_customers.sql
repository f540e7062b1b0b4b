-- The rows of "customers", which the enclosing statement defines, with every match in the two ERP feeds.
SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
    if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr) AS gender, bdate AS birth_date, cntry AS country,
    cst_marital_status AS marital_status, cst_create_date AS create_date
FROM (SELECT *, cst_key AS cid FROM customers)
LEFT JOIN {cleansed_demographics} USING (cid)
LEFT JOIN {cleansed_locations} USING (cid)

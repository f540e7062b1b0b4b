-- Every demographic record with its birth date, and whether it can be read.
SELECT *,
    CASE WHEN regexp_full_match(bdate, '\d{4}-\d\d-\d\d') AND bdate >= '0001' THEN TRY_CAST(bdate AS DATE) END AS born,
    bdate IS NULL OR born IS NOT NULL AS readable
FROM erp_cust_az12

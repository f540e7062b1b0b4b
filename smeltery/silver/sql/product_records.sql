-- Every product record with its start date, and whether it can be read.
SELECT *,
    CASE WHEN regexp_full_match(prd_start_dt, '\d{4}-\d\d-\d\d') AND prd_start_dt >= '0001'
        THEN TRY_CAST(prd_start_dt AS DATE) END AS started,
    prd_start_dt IS NULL OR started IS NOT NULL AS readable
FROM crm_prd_info

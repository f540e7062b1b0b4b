-- Every customer record with its cleansed values, and whether it can be read.
SELECT *,
    CASE WHEN regexp_full_match(cst_create_date, '\d{4}-\d\d-\d\d') AND cst_create_date >= '0001'
        THEN TRY_CAST(cst_create_date AS DATE) END AS created,
    cst_create_date IS NULL OR created IS NOT NULL AS readable,
    struct_pack(
        cst_key,
        cst_firstname := coalesce(nullif(trim(cst_firstname, ' '), ''), 'n/a'),
        cst_lastname := coalesce(nullif(trim(cst_lastname, ' '), ''), 'n/a'),
        cst_marital_status :=
            coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a'),
        cst_gndr := coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a'),
        cst_create_date := created
    ) AS cleansed
FROM crm_cust_info

-- Customer numbers that the three sources don't agree on.
WITH crm AS (SELECT cst_key AS cid, list(cst_gndr) AS genders FROM {cleansed_customers} GROUP BY ALL),
erp AS (SELECT cid, list(gen) AS genders FROM {cleansed_demographics} GROUP BY ALL),
places AS (SELECT cid, count(*) AS size FROM {cleansed_locations} GROUP BY ALL)
SELECT cid AS customer_number, coalesce(len(crm.genders), 0) AS crm_rows,
    coalesce(len(erp.genders), 0) AS demographic_rows, coalesce(size, 0) AS location_rows,
    ('Male' IN crm.genders AND 'Female' IN erp.genders OR 'Female' IN crm.genders AND 'Male' IN erp.genders) IS TRUE
        AS gender_conflict
FROM crm FULL JOIN erp USING (cid) FULL JOIN places USING (cid)
WHERE cid IS NOT NULL AND (gender_conflict OR [crm_rows, demographic_rows, location_rows] <> [1, 1, 1])

-- Every location record, with its id undashed and its country spelt out.
SELECT translate(cid, '-', '') AS cid,
    coalesce(
        MAP {'DE': 'GERMANY', 'US': 'United States', 'USA': 'United States'}[trim(cntry, ' ')],
        nullif(trim(cntry, ' '), ''),
        'n/a'
    ) AS cntry,
    TIMESTAMP '2025-02-01' AS dwh_create_date
FROM erp_loc_a101

-- Every readable demographic record, without id prefixes and implausible birth dates.
SELECT regexp_replace(cid, '(?s)^NA.?', '') AS cid,
    if(born BETWEEN DATE '1924-01-01' AND DATE '2025-02-01', born, NULL) AS bdate,
    coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'n/a') AS gen,
    TIMESTAMP '2025-02-01' AS dwh_create_date
FROM {demographic_records}
WHERE readable

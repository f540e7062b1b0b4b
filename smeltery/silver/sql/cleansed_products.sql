-- Every readable product version, valid until the next one of the same raw key.
SELECT prd_id, raw.prd_key[7:] AS prd_key, translate(raw.prd_key[:5], '-', '_') AS cat_id, prd_nm,
    coalesce(raw.prd_cost, 0) AS prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other sales', 'T': 'Touring'}[upper(trim(raw.prd_line, ' '))], 'n/a'
    ) AS prd_line,
    started AS prd_start_dt,
    lead(started) OVER versions - 1 AS prd_end_dt,
    TIMESTAMP '2025-02-01' AS dwh_create_date
FROM {product_records} AS raw
WHERE readable
WINDOW versions AS (PARTITION BY raw.prd_key ORDER BY started, prd_id, prd_nm, raw.prd_cost, raw.prd_line)

-- Every category, with all text but its id trimmed.
SELECT id, trim(COLUMNS(* EXCLUDE id), ' '), TIMESTAMP '2025-02-01' AS dwh_create_date
FROM erp_px_cat_g1v2

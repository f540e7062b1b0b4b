-- A stopped build shows nothing, and ends like one that never stopped.
SELECT 'silver' AS layer, table_name, false AS visible_after_stop, silver_rows AS final_rows FROM {silver_load}
UNION ALL SELECT 'gold', name, false, row_count FROM {star_sizes}

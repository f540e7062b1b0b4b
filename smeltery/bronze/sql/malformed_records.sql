-- Records that are no row of their feed's table. A layout has a letter per column: text, int or bigint.
WITH layouts (feed, layout) AS (
    VALUES ('crm_cust_info', 'btttttt'), ('crm_prd_info', 'bttittt'), ('crm_sales_details', 'ttttttttt'),
        ('erp_cust_az12', 'ttt'), ('erp_loc_a101', 'tt'), ('erp_px_cat_g1v2', 'tttt')
), judged AS (
    SELECT file_id, record_no, feed, record_text, CASE
        WHEN layout IS NULL THEN 'unknown_feed'
        WHEN fields IS NULL THEN 'bad_syntax'
        WHEN len(fields) <> len(layout) THEN 'field_count'
        WHEN list_bool_or([
            NOT regexp_full_match(field, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
                OR TRY_CAST(field AS BIGINT) IS NULL
                OR (layout[place] = 'i' AND TRY_CAST(field AS INTEGER) IS NULL)
            FOR field, place IN fields IF layout[place] <> 't' AND field IS NOT NULL
        ]) THEN 'bad_integer'
        WHEN list_bool_or([length(rtrim(field, ' ')) > 50 FOR field, place IN fields IF layout[place] = 't'])
            THEN 'too_long'
    END AS reason
    FROM {parsed_records} JOIN landing_records USING (file_id, record_no, feed) LEFT JOIN layouts USING (feed)
)
SELECT * FROM judged WHERE reason IS NOT NULL

-- Per feed, its good and bad records, and the nulls and characters that the good ones store.
WITH records AS (
    SELECT feed, reason, CASE WHEN reason IS NULL THEN [
        if(
            feed || place IN ('crm_cust_info1', 'crm_prd_info1', 'crm_prd_info4'),
            TRY_CAST(field AS BIGINT)::VARCHAR,
            left(field, 50)
        )
        FOR field, place IN fields
    ] END AS stored
    FROM {parsed_records} LEFT JOIN {malformed_records} USING (file_id, record_no, feed)
)
SELECT feed, count(stored) AS loaded_rows, count(reason) AS quarantined_rows,
    coalesce(sum(len(stored) - list_count(stored)), 0)::BIGINT AS null_values,
    coalesce(sum(list_sum([length(value) FOR value IN stored])), 0)::BIGINT AS total_chars
FROM records
GROUP BY feed

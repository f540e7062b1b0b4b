-- Each run ends as if it had been the only one.
SELECT 1 AS run_no, * FROM (WITH landing_records AS (FROM landing_records WHERE record_no <= 2) FROM {file_verdicts})
UNION ALL
SELECT 2, * FROM (
    WITH landing_records AS (
        FROM landing_records QUALIFY record_no <= greatest(2, ceil(max(record_no) OVER (PARTITION BY file_id, feed) / 2))
    )
    FROM {file_verdicts}
)
UNION ALL
SELECT 3, * FROM {file_verdicts}

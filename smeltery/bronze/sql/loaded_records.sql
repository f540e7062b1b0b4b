-- The values of the records of accepted files: as text cut to its limit, and as numbers.
SELECT file_id, feed,
    [left(field, 50) FOR field IN fields] AS texts,
    [TRY_CAST(field AS BIGINT) FOR field IN fields] AS numbers
FROM {parsed_records} JOIN {file_load} USING (file_id, feed)
WHERE status = 'loaded'

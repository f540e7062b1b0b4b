-- Each delivered file, which one bad record rejects.
SELECT file_id, feed,
    if(count(reason) = 0, 'loaded', 'rejected') AS status,
    count(*) FILTER (record_no <> 1) AS records,
    count(reason) AS bad_records,
    min(record_no) FILTER (reason IS NOT NULL) AS first_bad_record,
    if(count(reason) = 0, records, 0) AS loaded_rows
FROM landing_records LEFT JOIN {malformed_records} USING (file_id, record_no, feed)
GROUP BY file_id, feed

-- Each file with content, and the first file of its feed that has the same.
WITH contents AS (
    SELECT file_id, feed, list(record_text ORDER BY record_no) AS content
    FROM landing_records WHERE record_no <> 1 GROUP BY file_id, feed
)
SELECT file_id, feed, len(content) AS records,
    min(file_id) OVER (PARTITION BY feed, content) AS original_file_id,
    original_file_id <> file_id AS resent
FROM contents

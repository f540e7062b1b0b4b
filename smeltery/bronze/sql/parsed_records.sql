-- Every record but the headers, with its values. They are null as a whole where the syntax is broken.
SELECT file_id, record_no, feed,
    CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
        FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] END AS fields
FROM landing_records
WHERE record_no <> 1

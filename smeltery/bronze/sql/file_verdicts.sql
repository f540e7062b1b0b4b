-- Each delivered file with its status when resent files are skipped, and the rows that it then has in bronze.
SELECT file_id, feed, if(status = 'loaded' AND resent, 'resent', status) AS status, files.records,
    if(status = 'loaded' AND resent IS NOT TRUE, files.records, 0) AS stored_rows
FROM {file_load} AS files LEFT JOIN {resent_files} USING (file_id, feed)

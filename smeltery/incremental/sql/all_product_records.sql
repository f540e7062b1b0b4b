-- The product feed together with the records of its accepted files.
FROM crm_prd_info UNION ALL
SELECT numbers[1], texts[2], texts[3], numbers[4]::INTEGER, texts[5], texts[6], texts[7]
FROM {loaded_records} WHERE feed = 'crm_prd_info'

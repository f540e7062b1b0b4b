-- Each value of the five coded columns with its label.
WITH codes (column_name, labels) AS (
    VALUES ('cst_marital_status', MAP {'S': 'Single', 'M': 'Married'}),
        ('cst_gndr', MAP {'F': 'Female', 'M': 'Male'}),
        ('prd_line', MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other sales', 'T': 'Touring'}),
        ('gen', MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}),
        ('cntry', MAP {'DE': 'GERMANY', 'US': 'United States', 'USA': 'United States'})
)
SELECT table_name, column_name, raw_value,
    coalesce(if(column_name = 'cntry', coalesce(labels[code], nullif(code, '')), labels[upper(code)]), 'n/a') AS label,
    row_count
FROM (SELECT *, trim(raw_value, ' ') AS code FROM {raw_cells}) JOIN codes USING (column_name)

-- The first known value of each attribute among a cluster's rows, newest first.
WITH members AS (
    SELECT *, row_number() OVER (ORDER BY create_date DESC NULLS FIRST, customer_key DESC) AS place
    FROM {dim_customers} JOIN {identity_clusters} USING (customer_id)
)
SELECT cluster_id, cluster_size, min(create_date) AS first_create_date,
    coalesce(arg_min(nullif(COLUMNS(['first_name', 'last_name', 'gender', 'marital_status']), 'n/a'), place), 'n/a'),
    arg_min(birth_date, place) AS birth_date,
    coalesce(arg_min(nullif(country, 'n/a'), place), 'n/a') AS country
FROM members
GROUP BY cluster_id, cluster_size

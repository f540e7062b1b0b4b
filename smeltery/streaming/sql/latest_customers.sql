-- The stream ends where the batch refresh does.
SELECT * EXCLUDE (dwh_create_date) FROM {cleansed_customers}

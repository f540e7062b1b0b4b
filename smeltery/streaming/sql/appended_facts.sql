-- The stream ends where the batch refresh does.
SELECT * FROM {fact_sales}

-- The customers after their change log, conformed.
WITH customers AS {customers_after_changes}
SELECT * FROM {conformed_customers}

-- Merging the new rows ends where a full refresh does.
SELECT * FROM {sales_after_deliveries}

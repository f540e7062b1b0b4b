-- The smallest id that each id reaches through shared numbers and shared names with birth dates.
WITH RECURSIVE people AS {dim_customers}, traits AS (
    SELECT customer_id, [customer_number] AS trait FROM people WHERE trim(customer_number, ' ') <> ''
    UNION SELECT customer_id, [lower(first_name), lower(last_name), birth_date::VARCHAR]
    FROM people WHERE birth_date IS NOT NULL AND first_name <> 'n/a' AND last_name <> 'n/a'
), spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY trait) AS hub FROM traits),
links (here, there) AS (SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM people
    UNION SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id

-- Every two people of a birth date, compared. Edit distance works on bytes here, so each pair's
-- distinct non-ASCII letters are first replaced by capitals, which lower-case names don't hold.
WITH people AS (
    SELECT DISTINCT customer_id, birth_date, lower(first_name || ' ' || last_name) AS name
    FROM {dim_customers} WHERE first_name <> 'n/a' AND last_name <> 'n/a'
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.name AS name_a, b.name AS name_b,
        coalesce(array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '[^\x00-\x7f]')), ''), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM people AS a JOIN people AS b USING (birth_date)
    WHERE a.customer_id < b.customer_id AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT customer_id_a, customer_id_b,
    min(levenshtein(translate(name_a, wide, narrow), translate(name_b, wide, narrow)))::INTEGER AS distance
FROM pairs
GROUP BY ALL
HAVING distance <= 2

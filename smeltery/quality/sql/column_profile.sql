-- The profile of each column of the six feeds.
WITH declared AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name SIMILAR TO '(crm|erp)_.*' AND table_name NOT LIKE '%changes'
)
SELECT table_name, column_name, coalesce(sum(cells.row_count), 0)::BIGINT AS row_count,
    coalesce(sum(cells.row_count) FILTER (raw_value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(cells.row_count) FILTER (regexp_full_match(raw_value, ' *')), 0)::BIGINT AS blank_count,
    coalesce(sum(cells.row_count) FILTER (regexp_matches(raw_value, '^ +[^ ]|[^ ] +$')), 0)::BIGINT AS padded_count,
    count(raw_value) AS distinct_count, max(length(raw_value))::INTEGER AS max_length,
    first(raw_value ORDER BY cells.row_count DESC, raw_value) FILTER (raw_value IS NOT NULL) AS top_value,
    coalesce(max(cells.row_count) FILTER (raw_value IS NOT NULL), 0) AS top_count
FROM declared LEFT JOIN {raw_cells} AS cells USING (table_name, column_name)
GROUP BY table_name, column_name

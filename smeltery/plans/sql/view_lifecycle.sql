-- The views show nothing, then the star, then are gone, then show the star again.
SELECT phase, name AS view_name, filled IS NOT NULL AS present, row_count * filled AS row_count,
    key_sum * filled AS key_sum
FROM (
    SELECT *, unnest(['empty', 'loaded', 'dropped', 'restored']) AS phase, unnest([0, 1, NULL, 1]) AS filled
    FROM {star_sizes}
)

-- Each order by the last change of each of its lines.
SELECT sls_order_nm AS order_number, count(*) FILTER (op <> 'D') AS live_lines,
    count(sls_ship_dt) FILTER (op <> 'D') AS shipped_lines,
    coalesce(sum(sls_sales) FILTER (op <> 'D'), 0)::BIGINT AS sales_amount, max(last_change_id) AS last_change_id,
    CASE
        WHEN live_lines = 0 THEN 'cancelled'
        WHEN shipped_lines = 0 THEN 'open'
        WHEN shipped_lines = live_lines THEN 'shipped'
        ELSE 'partly_shipped'
    END AS status
FROM {deciding_sales_changes}
GROUP BY sls_order_nm

-- Every order line with its raw numbers, its cleansed values, and the values that can't be read.
WITH texts AS (
    SELECT *,
        ['sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price'] AS names,
        [sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price] AS texts
    FROM crm_sales_details
), converted AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN if(place = 1, TRY_CAST(text AS BIGINT), TRY_CAST(text AS INTEGER)) END
        FOR text, place IN texts
    ] AS numbers, [
        CASE WHEN regexp_full_match(text, '\d{8}') AND text >= '0001'
            THEN TRY_CAST(concat_ws('-', text[:4], text[5:6], text[7:]) AS DATE) END
        FOR text IN texts
    ] AS dates
    FROM texts
), judged AS (
    SELECT *, numbers[5] AS amount, numbers[6] AS units, numbers[7] AS price, list_filter([
        struct_pack(column_name := names[place], raw_value := text, reason := CASE
            WHEN text IS NOT NULL AND numbers[place] IS NULL THEN 'bad_integer'
            WHEN place IN (2, 3, 4) AND numbers[place] <> 0 AND length(text) = 8 AND dates[place] IS NULL
                THEN 'bad_date'
        END)
        FOR text, place IN texts
    ], lambda value: value.reason IS NOT NULL) AS problems
    FROM converted
)
SELECT * EXCLUDE (names, texts, numbers, dates), len(problems) = 0 AS readable, struct_pack(
    sls_cust_id := numbers[1],
    sls_order_dt := dates[2],
    sls_ship_dt := dates[3],
    sls_due_dt := dates[4],
    sls_sales := if(amount > 0 AND (amount <> units * abs(price)) IS NOT TRUE, amount, units * abs(price)),
    sls_quantity := units::INTEGER,
    sls_price := if(price > 0, price, amount // nullif(units, 0))
) AS cleansed
FROM judged

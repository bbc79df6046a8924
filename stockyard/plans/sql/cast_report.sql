SELECT 'raw_deliveries' AS table_name, 'shipping_date' AS column_name, 'shipping_date_unparsed' AS "check",
       CAST(count(*) AS BIGINT) AS failing_rows, CAST(count(DISTINCT shipping_date) AS BIGINT) AS failing_values
FROM raw_deliveries
WHERE shipping_date IS NOT NULL
  AND (NOT regexp_full_match(shipping_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') OR try_strptime(shipping_date, '%m/%d/%y') IS NULL)
UNION ALL
SELECT 'raw_orders', 'order_id', 'order_id_too_long', CAST(count(*) AS BIGINT), CAST(count(DISTINCT order_id) AS BIGINT)
FROM raw_orders WHERE length(CAST(order_id AS VARCHAR)) > 10
UNION ALL
SELECT 'raw_deliveries', 'order_id', 'order_id_too_long', CAST(count(*) AS BIGINT), CAST(count(DISTINCT order_id) AS BIGINT)
FROM raw_deliveries WHERE length(CAST(order_id AS VARCHAR)) > 10

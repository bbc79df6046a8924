SELECT table_name, column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
       CASE WHEN rows > 0 THEN nulls / rows END AS null_rate,
       CASE WHEN rows > 0 THEN nulls / rows END > 0.001 AS over_mark
FROM (
    SELECT 'raw_orders' AS table_name, column_name, rows, nulls FROM (SELECT count(*) AS rows, count(*) - count(COLUMNS(*)) FROM raw_orders) UNPIVOT (nulls FOR column_name IN (COLUMNS(* EXCLUDE (rows))))
    UNION ALL
    SELECT 'raw_customers' AS table_name, column_name, rows, nulls FROM (SELECT count(*) AS rows, count(*) - count(COLUMNS(*)) FROM raw_customers) UNPIVOT (nulls FOR column_name IN (COLUMNS(* EXCLUDE (rows))))
    UNION ALL
    SELECT 'raw_products' AS table_name, column_name, rows, nulls FROM (SELECT count(*) AS rows, count(*) - count(COLUMNS(*)) FROM raw_products) UNPIVOT (nulls FOR column_name IN (COLUMNS(* EXCLUDE (rows))))
    UNION ALL
    SELECT 'raw_deliveries' AS table_name, column_name, rows, nulls FROM (SELECT count(*) AS rows, count(*) - count(COLUMNS(*)) FROM raw_deliveries) UNPIVOT (nulls FOR column_name IN (COLUMNS(* EXCLUDE (rows))))
    UNION ALL
    SELECT 'order_dim' AS table_name, column_name, rows, nulls FROM (SELECT count(*) AS rows, count(*) - count(COLUMNS(*)) FROM order_dim) UNPIVOT (nulls FOR column_name IN (COLUMNS(* EXCLUDE (rows))))
    UNION ALL
    SELECT 'customer_dim' AS table_name, column_name, rows, nulls FROM (SELECT count(*) AS rows, count(*) - count(COLUMNS(*)) FROM customer_dim) UNPIVOT (nulls FOR column_name IN (COLUMNS(* EXCLUDE (rows))))
    UNION ALL
    SELECT 'product_dim' AS table_name, column_name, rows, nulls FROM (SELECT count(*) AS rows, count(*) - count(COLUMNS(*)) FROM product_dim) UNPIVOT (nulls FOR column_name IN (COLUMNS(* EXCLUDE (rows))))
    UNION ALL
    SELECT 'delivery_dim' AS table_name, column_name, rows, nulls FROM (SELECT count(*) AS rows, count(*) - count(COLUMNS(*)) FROM delivery_dim) UNPIVOT (nulls FOR column_name IN (COLUMNS(* EXCLUDE (rows))))
) n

WITH parts AS (
    SELECT 'raw_orders' AS table_name,
           (SELECT count(*) FROM raw_orders) AS rows,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM raw_orders)) AS distinct_rows,
           (SELECT count(*) FILTER (WHERE n >= 2) FROM (SELECT count(*) n FROM raw_orders GROUP BY order_id, order_product_id)) AS repeated_keys,
           (SELECT coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM (SELECT count(*) n FROM raw_orders GROUP BY order_id, order_product_id)) AS rows_on_repeated_keys
    UNION ALL
    SELECT 'raw_customers', (SELECT count(*) FROM raw_customers),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM raw_customers)),
           (SELECT count(*) FILTER (WHERE n >= 2) FROM (SELECT count(*) n FROM raw_customers GROUP BY customer_id)),
           (SELECT coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM (SELECT count(*) n FROM raw_customers GROUP BY customer_id))
    UNION ALL
    SELECT 'raw_products', (SELECT count(*) FROM raw_products),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM raw_products)),
           (SELECT count(*) FILTER (WHERE n >= 2) FROM (SELECT count(*) n FROM raw_products GROUP BY product_id)),
           (SELECT coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM (SELECT count(*) n FROM raw_products GROUP BY product_id))
    UNION ALL
    SELECT 'raw_deliveries', (SELECT count(*) FROM raw_deliveries),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM raw_deliveries)),
           (SELECT count(*) FILTER (WHERE n >= 2) FROM (SELECT count(*) n FROM raw_deliveries GROUP BY order_id)),
           (SELECT coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM (SELECT count(*) n FROM raw_deliveries GROUP BY order_id))
    UNION ALL
    SELECT 'order_dim', (SELECT count(*) FROM order_dim), (SELECT count(*) FROM order_dim),
           (SELECT count(*) FILTER (WHERE n >= 2) FROM (SELECT count(*) n FROM order_dim GROUP BY order_id, order_product_id)),
           (SELECT coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM (SELECT count(*) n FROM order_dim GROUP BY order_id, order_product_id))
    UNION ALL
    SELECT 'customer_dim', (SELECT count(*) FROM customer_dim), (SELECT count(*) FROM customer_dim),
           (SELECT count(*) FILTER (WHERE n >= 2) FROM (SELECT count(*) n FROM customer_dim GROUP BY customer_id)),
           (SELECT coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM (SELECT count(*) n FROM customer_dim GROUP BY customer_id))
    UNION ALL
    SELECT 'product_dim', (SELECT count(*) FROM product_dim), (SELECT count(*) FROM product_dim),
           (SELECT count(*) FILTER (WHERE n >= 2) FROM (SELECT count(*) n FROM product_dim GROUP BY product_id)),
           (SELECT coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM (SELECT count(*) n FROM product_dim GROUP BY product_id))
    UNION ALL
    SELECT 'delivery_dim', (SELECT count(*) FROM delivery_dim), (SELECT count(*) FROM delivery_dim),
           (SELECT count(*) FILTER (WHERE n >= 2) FROM (SELECT count(*) n FROM delivery_dim GROUP BY delivery_id)),
           (SELECT coalesce(sum(n) FILTER (WHERE n >= 2), 0) FROM (SELECT count(*) n FROM delivery_dim GROUP BY delivery_id))
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(rows - distinct_rows AS BIGINT) AS surplus_rows,
       CAST(repeated_keys AS BIGINT) AS repeated_keys, CAST(rows_on_repeated_keys AS BIGINT) AS rows_on_repeated_keys
FROM parts

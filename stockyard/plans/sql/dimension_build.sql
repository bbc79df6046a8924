SELECT 'order_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_dim
UNION ALL SELECT 'customer_dim', CAST(count(*) AS BIGINT) FROM customer_dim
UNION ALL SELECT 'delivery_dim', CAST(count(*) AS BIGINT) FROM delivery_dim
UNION ALL SELECT 'product_dim', CAST(count(*) AS BIGINT) FROM product_dim

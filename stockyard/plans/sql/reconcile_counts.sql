SELECT 'raw_orders' AS source, 'rows_read' AS measure, CAST(count(*) AS BIGINT) AS value FROM raw_orders
UNION ALL SELECT 'raw_orders', 'rows_filtered', 0
UNION ALL SELECT 'raw_orders', 'dimension_rows', count(*) FROM order_dim
UNION ALL SELECT 'raw_customers', 'rows_read', count(*) FROM raw_customers
UNION ALL SELECT 'raw_customers', 'rows_filtered', 0
UNION ALL SELECT 'raw_customers', 'dimension_rows', count(*) FROM customer_dim
UNION ALL SELECT 'raw_products', 'rows_read', count(*) FROM raw_products
UNION ALL SELECT 'raw_products', 'rows_filtered', 0
UNION ALL SELECT 'raw_products', 'dimension_rows', count(*) FROM product_dim
UNION ALL SELECT 'raw_deliveries', 'rows_read', count(*) FROM raw_deliveries
UNION ALL SELECT 'raw_deliveries', 'rows_filtered', count(*) FILTER (WHERE shipping_date IS NULL) FROM raw_deliveries
UNION ALL SELECT 'raw_deliveries', 'dimension_rows', count(*) FROM delivery_dim
UNION ALL SELECT 'order_dim', 'no_customer', count(*) FROM order_dim o
    WHERE NOT EXISTS (SELECT 1 FROM customer_dim c WHERE c.customer_id = o.order_customer_id)
UNION ALL SELECT 'order_dim', 'no_product', count(*) FROM order_dim o
    WHERE NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = o.order_product_id)
UNION ALL SELECT 'order_dim', 'no_delivery', count(*) FROM order_dim o
    WHERE NOT EXISTS (SELECT 1 FROM delivery_dim d WHERE d.delivery_id = o.order_id)
UNION ALL SELECT 'order_dim', 'joined', count(*) FROM order_dim o
    WHERE EXISTS (SELECT 1 FROM customer_dim c WHERE c.customer_id = o.order_customer_id)
      AND EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = o.order_product_id)
      AND EXISTS (SELECT 1 FROM delivery_dim d WHERE d.delivery_id = o.order_id)

WITH o AS (SELECT *, min(landed_at) OVER (PARTITION BY order_id, order_customer_id, order_product_id, order_quantity,
               discount_percentage, discount_rate, profit_ratio, payment_type, order_status, product_price) AS first_at FROM raw_orders),
c AS (SELECT *, min(landed_at) OVER (PARTITION BY customer_id, customer_fname, customer_lname, customer_segment,
               customer_city, customer_state, customer_county, customer_zipcode) AS first_at FROM raw_customers),
p AS (SELECT *, min(landed_at) OVER (PARTITION BY product_id, product_name, department_id, department_name,
               category_id, category_name) AS first_at FROM raw_products),
d AS (SELECT *, min(landed_at) OVER (PARTITION BY order_id, shipping_days, delivery_status, late_delivery_risk,
               shipping_date, shipping_mode) AS first_at FROM raw_deliveries)
SELECT 'raw_orders' AS table_name, source_file, min(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE landed_at > first_at) AS BIGINT) AS resent_rows FROM o GROUP BY source_file
UNION ALL
SELECT 'raw_customers', source_file, min(landed_at), CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE landed_at > first_at) AS BIGINT) FROM c GROUP BY source_file
UNION ALL
SELECT 'raw_products', source_file, min(landed_at), CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE landed_at > first_at) AS BIGINT) FROM p GROUP BY source_file
UNION ALL
SELECT 'raw_deliveries', source_file, min(landed_at), CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE landed_at > first_at) AS BIGINT) FROM d GROUP BY source_file

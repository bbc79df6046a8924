SELECT 'total' AS level, CAST(NULL AS BIGINT) AS order_customer_id, CAST(NULL AS BIGINT) AS order_product_id,
       CAST(sum(total_order_quantity) AS BIGINT) AS units, CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales
FROM fact_sales
UNION ALL
SELECT 'customer', order_customer_id, NULL, CAST(sum(total_order_quantity) AS BIGINT), CAST(sum(total_sales) AS DECIMAL(38,2))
FROM fact_sales GROUP BY order_customer_id
UNION ALL
SELECT 'product', order_customer_id, order_product_id, CAST(sum(total_order_quantity) AS BIGINT), CAST(sum(total_sales) AS DECIMAL(38,2))
FROM fact_sales GROUP BY order_customer_id, order_product_id

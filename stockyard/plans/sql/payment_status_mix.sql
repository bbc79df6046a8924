SELECT payment_type, order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(total_order_quantity), 0) AS BIGINT) AS units,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales
FROM fact_sales
GROUP BY payment_type, order_status

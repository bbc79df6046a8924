SELECT order_size_category, shipping_mode, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(coalesce(sum(total_order_quantity), 0) AS BIGINT) AS units,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales
FROM fact_sales
GROUP BY order_size_category, shipping_mode

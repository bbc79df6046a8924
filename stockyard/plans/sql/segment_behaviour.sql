SELECT customer_segment,
       CAST(count(DISTINCT order_customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(total_order_quantity), 0) AS BIGINT) AS units,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales,
       CAST(sum(total_sales) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM sales_view_all
GROUP BY customer_segment

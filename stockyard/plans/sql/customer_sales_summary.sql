SELECT order_customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(total_order_quantity), 0) AS BIGINT) AS units,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales, sum(net_profit) AS net_profit,
       min(shipping_date) AS first_ship_date, max(shipping_date) AS last_ship_date
FROM sales_view_all
GROUP BY order_customer_id

SELECT ship_month, customer_segment, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales, sum(net_profit) AS net_profit
FROM sales_view_all
GROUP BY ship_month, customer_segment

SELECT CAST(coalesce(sum(total_order_quantity), 0) AS BIGINT) AS units,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales,
       sum(net_profit) AS net_profit,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM sales_view_all

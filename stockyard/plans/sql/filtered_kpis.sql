SELECT CAST(coalesce(sum(total_order_quantity), 0) AS BIGINT) AS units,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales,
       sum(net_profit) AS net_profit,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT CASE WHEN EXISTS (
           SELECT 1 FROM delivery_dim d
           WHERE d.is_late_delivery AND d.delivery_id = s.order_id
             AND d.shipping_date IS NOT DISTINCT FROM s.shipping_date
             AND d.delivery_status IS NOT DISTINCT FROM s.delivery_status
             AND d.shipping_mode IS NOT DISTINCT FROM s.shipping_mode) THEN order_id END) AS BIGINT) AS late_orders
FROM sales_view_all s
WHERE ship_year IN (2022, 2023) AND ship_quarter IN (2, 4) AND shipping_mode IN ('Standard class', 'Same day')

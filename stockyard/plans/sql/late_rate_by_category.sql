SELECT s.category_name, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE d.is_late_delivery) AS BIGINT) AS late,
       count(*) FILTER (WHERE d.is_late_delivery) / count(*) AS late_rate,
       avg(d.shipping_days) AS avg_shipping_days
FROM delivery_view d
JOIN (SELECT DISTINCT order_id, shipping_date, delivery_status, shipping_mode, category_name FROM sales_view_all) s
  ON d.delivery_id = s.order_id
 AND d.shipping_date IS NOT DISTINCT FROM s.shipping_date
 AND d.delivery_status IS NOT DISTINCT FROM s.delivery_status
 AND d.shipping_mode IS NOT DISTINCT FROM s.shipping_mode
GROUP BY s.category_name

SELECT avg(shipping_days) AS avg_shipping_days,
       CAST(count(DISTINCT CASE WHEN is_late_delivery THEN delivery_id END) AS BIGINT) AS late_orders,
       CAST(count(DISTINCT delivery_id) AS BIGINT) AS deliveries
FROM delivery_dim

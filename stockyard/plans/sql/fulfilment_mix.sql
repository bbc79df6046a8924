SELECT shipping_mode, delivery_status, delivery_category,
       CAST(count(*) AS BIGINT) AS deliveries, avg(shipping_days) AS avg_shipping_days
FROM delivery_dim
GROUP BY shipping_mode, delivery_status, delivery_category

SELECT shipping_mode, shipping_days, CAST(count(*) AS BIGINT) AS deliveries,
       count(*) / sum(count(*)) OVER (PARTITION BY shipping_mode) AS share
FROM delivery_dim
GROUP BY shipping_mode, shipping_days

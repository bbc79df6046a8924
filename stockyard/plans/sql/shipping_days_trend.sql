SELECT CAST(date_trunc('month', shipping_date) AS DATE) AS ship_month,
       CAST(count(*) AS BIGINT) AS deliveries, avg(shipping_days) AS avg_shipping_days,
       count(*) FILTER (WHERE is_late_delivery) / count(*) AS late_rate
FROM delivery_dim
GROUP BY 1

SELECT p.customer_county, p.customer_state, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE d.is_late_delivery) AS BIGINT) AS late,
       count(*) FILTER (WHERE d.is_late_delivery) / count(*) AS late_rate
FROM delivery_view d
JOIN (
    SELECT DISTINCT f.order_id, f.shipping_date, f.delivery_status, f.shipping_mode, c.customer_county, c.customer_state
    FROM fact_sales f
    JOIN (SELECT DISTINCT customer_id, customer_county, customer_state FROM customer_dim) c
      ON f.order_customer_id = c.customer_id
) p
  ON d.delivery_id = p.order_id
 AND d.shipping_date IS NOT DISTINCT FROM p.shipping_date
 AND d.delivery_status IS NOT DISTINCT FROM p.delivery_status
 AND d.shipping_mode IS NOT DISTINCT FROM p.shipping_mode
GROUP BY p.customer_county, p.customer_state

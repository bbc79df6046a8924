WITH units AS (SELECT delivery_id, coalesce(bool_or(is_late_delivery), false) AS late FROM delivery_view GROUP BY delivery_id),
counted AS (
    SELECT s.shipping_mode, s.customer_segment, s.category_name, s.order_size_category, s.ship_quarter,
           grouping(s.shipping_mode) AS g1, grouping(s.customer_segment) AS g2, grouping(s.category_name) AS g3,
           grouping(s.order_size_category) AS g4, grouping(s.ship_quarter) AS g5,
           count(DISTINCT delivery_id) AS deliveries,
           count(DISTINCT delivery_id) FILTER (WHERE late) / count(DISTINCT delivery_id) AS late_rate
    FROM units JOIN sales_view_all s ON s.order_id = delivery_id
    GROUP BY CUBE (s.shipping_mode, s.customer_segment, s.category_name, s.order_size_category, s.ship_quarter)
),
patterns AS (
    SELECT * FROM counted
    WHERE (g1 = 1 OR shipping_mode IS NOT NULL) AND (g2 = 1 OR customer_segment IS NOT NULL) AND (g3 = 1 OR category_name IS NOT NULL)
      AND (g4 = 1 OR order_size_category IS NOT NULL) AND (g5 = 1 OR ship_quarter IS NOT NULL)
)
SELECT p.shipping_mode, p.customer_segment, p.category_name, p.order_size_category, CAST(p.ship_quarter AS INTEGER) AS ship_quarter,
       CAST(p.deliveries AS BIGINT) AS deliveries, p.late_rate,
       p.late_rate / (SELECT late_rate FROM patterns WHERE g1 + g2 + g3 + g4 + g5 = 5) AS lift
FROM patterns p
JOIN patterns r
  ON r.g1 + r.g2 + r.g3 + r.g4 + r.g5 = p.g1 + p.g2 + p.g3 + p.g4 + p.g5 + 1
 AND (r.g1 = 1 OR r.shipping_mode = p.shipping_mode) AND (r.g2 = 1 OR r.customer_segment = p.customer_segment)
 AND (r.g3 = 1 OR r.category_name = p.category_name) AND (r.g4 = 1 OR r.order_size_category = p.order_size_category)
 AND (r.g5 = 1 OR r.ship_quarter = p.ship_quarter)
GROUP BY ALL
HAVING bool_and(p.late_rate > r.late_rate + 3 * sqrt(r.late_rate * (1 - r.late_rate) / p.deliveries))

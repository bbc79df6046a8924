SELECT c.customer_county, c.customer_state,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.order_customer_id) AS BIGINT) AS customers,
       CAST(sum(f.total_sales) AS DECIMAL(38,2)) AS gross_sales
FROM fact_sales f
JOIN (SELECT DISTINCT customer_id, customer_county, customer_state FROM customer_dim) c
  ON f.order_customer_id = c.customer_id
GROUP BY c.customer_county, c.customer_state

SELECT customer_segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM (SELECT customer_segment, order_customer_id, count(DISTINCT order_id) AS n
      FROM fact_sales GROUP BY customer_segment, order_customer_id) c
GROUP BY customer_segment

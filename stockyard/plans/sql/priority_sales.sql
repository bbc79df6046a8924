SELECT p.product_priority, p.department_name, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(coalesce(sum(f.total_order_quantity), 0) AS BIGINT) AS units,
       CAST(sum(f.total_sales) AS DECIMAL(38,2)) AS gross_sales
FROM fact_sales f
JOIN (SELECT DISTINCT product_id, product_priority, department_name FROM product_dim) p
  ON f.order_product_id = p.product_id
GROUP BY p.product_priority, p.department_name

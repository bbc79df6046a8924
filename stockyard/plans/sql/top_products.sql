SELECT CAST(row_number() OVER (ORDER BY gross_sales DESC NULLS LAST, order_product_id, product_name) AS INTEGER) AS rank,
       order_product_id, product_name, gross_sales
FROM (SELECT order_product_id, product_name, CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales
      FROM fact_sales GROUP BY order_product_id, product_name) g
ORDER BY gross_sales DESC NULLS LAST, order_product_id, product_name
LIMIT 5

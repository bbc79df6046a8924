SELECT category_name, rank, order_product_id, gross_sales
FROM (
    SELECT category_name, order_product_id, gross_sales,
           CAST(row_number() OVER (PARTITION BY category_name ORDER BY gross_sales DESC NULLS LAST, order_product_id) AS INTEGER) AS rank
    FROM (SELECT category_name, order_product_id, CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales
          FROM sales_view_all GROUP BY category_name, order_product_id) g
) r
WHERE rank <= 3

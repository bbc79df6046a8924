SELECT category_name, order_size_category, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales, sum(net_profit) AS net_profit,
       CASE WHEN sum(total_sales) <> 0 THEN sum(net_profit) / CAST(sum(total_sales) AS DOUBLE) END AS margin
FROM sales_view_all
GROUP BY category_name, order_size_category

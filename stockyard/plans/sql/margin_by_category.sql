SELECT category_id, category_name, gross_sales, net_profit, margin,
       margin - avg(margin) OVER () AS margin_gap,
       CAST(gross_sales AS DOUBLE) / CAST(sum(gross_sales) OVER () AS DOUBLE) AS sales_share
FROM (
    SELECT category_id, category_name, gross_sales, net_profit,
           CASE WHEN gross_sales <> 0 THEN net_profit / CAST(gross_sales AS DOUBLE) END AS margin
    FROM (SELECT category_id, category_name, CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales,
                 sum(net_profit) AS net_profit
          FROM sales_view_all GROUP BY category_id, category_name) g
) m

SELECT ship_month, gross_sales,
       CAST(sum(gross_sales) OVER (ORDER BY ship_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_sales
FROM (SELECT ship_month, CAST(coalesce(sum(total_sales), 0) AS DECIMAL(38,2)) AS gross_sales
      FROM sales_view_all WHERE ship_month IS NOT NULL GROUP BY ship_month) m

WITH g AS (
    SELECT category_name, ship_year, CAST(sum(total_sales) AS DECIMAL(38,2)) AS gross_sales
    FROM sales_view_all WHERE ship_year IS NOT NULL
    GROUP BY category_name, ship_year
)
SELECT g.category_name, g.ship_year, g.gross_sales, p.gross_sales AS prior_sales,
       CASE WHEN p.gross_sales <> 0 THEN CAST(g.gross_sales AS DOUBLE) / CAST(p.gross_sales AS DOUBLE) - 1 END AS growth
FROM g
LEFT JOIN g p ON p.category_name IS NOT DISTINCT FROM g.category_name AND p.ship_year = g.ship_year - 1

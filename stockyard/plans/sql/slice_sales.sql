SELECT fact_id, ship_year, ship_quarter, shipping_mode, category_name, total_sales, net_profit
FROM sales_view_all
WHERE ship_year IN (2022, 2023) AND ship_quarter IN (2, 4) AND shipping_mode IN ('Standard class', 'Same day')
